"""Deterministic case-level sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, xxhash64

from caseweave.operators.ordering import Ordering, group_sum, position

# Default sample size (the number of events a desktop process-map viewer can handle) and random seed.
DEFAULT_EVENT_BUDGET = 5_000_000
DEFAULT_SEED = 42


def sampling_fraction(
    cases: DataFrame, target_rows: int = DEFAULT_EVENT_BUDGET
) -> float:
    """Return the fraction of cases to sample for about `target_rows` events, based on `n_events` and capped at 1."""
    n_events = cases.agg(F.sum("n_events")).first()[0]
    return min(1.0, target_rows / n_events) if n_events else 1.0


def stratified_case_sample(
    cases: DataFrame,
    case_keys: Sequence[str],
    by: str,
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mark exactly `fraction` of each stratum, rounded half to even, as `sampled`.

    Cases are ranked by a seeded hash of their id, so the sample is independent of row order and partitioning. Also
    adds `stratum_size` and `quota`. `cases` is read several times and should be stored or materialized.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sampling fraction lies between 0 and 1, not {fraction}")
    hashed_df = cases.withColumn("_lot", xxhash64(lit(seed), *case_keys))
    ranked_df = Ordering(hashed_df, [by], ["_lot", *case_keys]).scan(
        hashed_df, _rank=position(), stratum_size=group_sum(lit(1))
    )
    quota = rint(col("stratum_size") * float(fraction)).cast("long")
    return ranked_df.withColumns(
        {"quota": quota, "sampled": col("_rank") <= quota}
    ).drop("_lot", "_rank")
