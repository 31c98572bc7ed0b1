"""Tests for the corpus pipeline on a corpus with known bad documents injected. The toxic words are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from caseweave.llm.inputs import SCHEMAS
from caseweave.sources.tables import read_stage, create_small_df, get_table_path
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    generate_text,
    collect_records,
    with_clashing_columns,
)

BENCHMARK_PASSAGE = generate_text(20, seed=-1000)
TOXIC_IDS = range(0, 200, 5)
TEXTS = [
    generate_text(60, k) + " grubbler snorfish" * (k in TOXIC_IDS) for k in range(200)
]
UNKNOWN_LANGUAGE_DOCS = {200: None, 201: "1 2 3", 202: "Η γάτα κάθεται στο χαλί."}
DUPLICATE_DOCS = {
    203: TEXTS[1],
    204: TEXTS[2].upper(),
    206: generate_text(3000, 500) + " more",
}
CONTAMINATED_DOCS = {
    205: generate_text(3000, 500),
    207: f"{generate_text(30, 501)} {BENCHMARK_PASSAGE}",
    208: f"{generate_text(600, 502)} {BENCHMARK_PASSAGE}.",
}
CORPUS = (
    dict(enumerate(TEXTS)) | UNKNOWN_LANGUAGE_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (
                k,
                text,
                None if k in UNKNOWN_LANGUAGE_DOCS else "en",
                "ab"[k % 2],
                len(text or ""),
            )
            for k, text in CORPUS.items()
        ],
        "labels": [(k, 1, int(k in TOXIC_IDS)) for k in range(100)],
        "benchmark": [(1, BENCHMARK_PASSAGE)],
    }
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
            get_table_path(corpus_dir, name)
        )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, data_dir, tmp_path):
    mixed = collect_records(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
    remaining_ids = set(CORPUS)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES,
        [TOXIC_IDS, UNKNOWN_LANGUAGE_DOCS, DUPLICATE_DOCS, [207]],
    ):
        stage_df = read_stage(spark, str(tmp_path), name)
        assert stage_df.dtypes == make_documents(spark, []).dtypes
        remaining_ids -= set(removed_ids)
        rows = collect_records(stage_df)
        assert [row["doc_id"] for row in rows] == sorted(remaining_ids), name
    assert (rows[-1]["text"], rows[-1]["n_chars"]) == (
        f"{generate_text(600, 502)} \n.",
        len(generate_text(600, 502)) + 3,
    )

    word_counts = Counter()
    for row in mixed:
        word_counts[row["source"]] += len(row["text"].split())
    total_words = sum(len(row["text"].split()) for row in rows)
    assert {row["doc_id"] for row in mixed} <= remaining_ids
    assert word_counts["a"] == pytest.approx(total_words / 3, abs=301) and word_counts[
        "b"
    ] == pytest.approx(2 * total_words / 3, abs=1500)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, data_dir, name, stage
):
    docs = make_documents(
        spark,
        [None, "", LONG_TEXT, TEXTS[1], TEXTS[1], TEXTS[2]],
        ids=[1, 2, 3, 4, 4, None],
    )
    docs = docs.withColumns(
        {column: when(col("doc_id") == 3, col(column)) for column in ("lang", "source")}
    )
    docs = with_clashing_columns(
        docs, ["toxicity", "lang_score", "component_id", "contaminated", "copies"]
    )
    result = stage(spark, docs, data_dir)
    assert result.drop("epoch").dtypes == docs.dtypes
    rows = collect_records(result.drop("epoch"))
    input_rows = collect_records(docs)
    assert rows and all(row in input_rows for row in rows)
    expected_ids = {
        "language": [3, 4, 4, None],
        "near_duplicates": [1, 3, 4, None],
    }.get(name, [1, 2, 3, 4, 4, None])
    assert name == "mixing" or [row["doc_id"] for row in rows] == expected_ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    assert collect_records(stage(spark, make_documents(spark, []), data_dir)) == []
