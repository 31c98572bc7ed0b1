"""Check that large logs are exported compressed and contain the same rows as uncompressed exports."""

import csv
import gzip
from collections import Counter
from pathlib import Path

import pytest

from caseweave.plans import cohorts
from caseweave.sources.csv import PLAIN_ROWS_SETTING, read_exported_log
from caseweave.sources.versions import get_current_version
from tests.regular_tables import write_regular_tables

EXPORTS = {
    cohorts.run_cohort_study: ["acuity_3_csv", "los_zones_csv", "crowding_csv"],
    cohorts.export_acuity_cohort: ["acuity_3_csv"],
    cohorts.export_crowding_log: ["crowding_csv"],
    cohorts.export_los_zones: ["los_zones_csv"],
}


def read_records_and_size(export_dir: str, pattern: str, opener) -> tuple[Counter, int]:
    records = Counter()
    paths = list(Path(export_dir).glob(pattern))
    for path in paths:
        with opener(path, "rt", newline="", encoding="utf-8") as file:
            records.update(
                tuple(record.items()) for record in csv.DictReader(file, strict=True)
            )
    return records, sum(path.stat().st_size for path in paths)


def assert_lossless_compression(
    spark, job, export_names: list[str], base_dir: Path
) -> None:
    data_dir = write_regular_tables(base_dir, n_stays=100)
    job(spark, data_dir, str(base_dir / "plain"))
    spark.conf.set(PLAIN_ROWS_SETTING, "100")
    try:
        job(spark, data_dir, str(base_dir / "packed"))
    finally:
        spark.conf.unset(PLAIN_ROWS_SETTING)
    for name in export_names:
        plain_dir, compressed_dir = (
            get_current_version(spark, base_dir / subdir / name)
            for subdir in ("plain", "packed")
        )
        expected, plain_bytes = read_records_and_size(plain_dir, "*.csv", open)
        records, compressed_bytes = read_records_and_size(
            compressed_dir, "*.csv.gz", gzip.open
        )
        assert records == expected and 0 < compressed_bytes < plain_bytes / 4
        assert (
            read_exported_log(spark, compressed_dir, "csv").count() == expected.total()
        )


@pytest.mark.parametrize("job", EXPORTS)
def test_large_log_export_is_compressed(spark, tmp_path, job):
    assert_lossless_compression(spark, job, EXPORTS[job], tmp_path)
