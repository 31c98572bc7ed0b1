"""Edge-case tests shared by all operators that add columns."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, unhex

from caseweave.llm.decontamination import find_contamination
from caseweave.llm.html_text import extract_main_text
from caseweave.llm.language import identify_language
from caseweave.llm.quality_network import score_quality, train
from caseweave.llm.quality_rules import apply_quality_rules
from caseweave.llm.token_counts import count_tokens, load_vocabulary
from caseweave.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    collect_records,
    with_clashing_columns,
)

# Operators under test, each keyed by one of the columns it adds.
OPERATORS = {
    "lang_pred": lambda docs: identify_language(docs, {"en": ["e", "th"]}),
    "kept": apply_quality_rules,
    "n_tokens": lambda docs: count_tokens(docs, load_vocabulary("byte_bpe_50k.json")),
    "toxicity": lambda docs: score_toxicity(
        docs, ToxicityModel(np.array([7]), np.array([1.0]), -2.0)
    ),
    "n_chars": lambda docs: extract_main_text(docs, html="text"),
    "quality_score": lambda docs: score_quality(
        docs, train([b"good", b"###"], np.array([1, 0]), n_steps=5)
    ),
    "n_hit": lambda docs: find_contamination(
        docs, make_documents(docs.sparkSession, ["a a"]), item_id="doc_id"
    ),
}


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_all_rows_and_other_columns(spark, added):
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, "again", "again"],
        ids=[*range(len(EDGE_CASE_TEXTS)), None, None],
    ).drop("n_chars")
    result = OPERATORS[added](with_clashing_columns(docs, [added.upper()]))
    assert [name for name in result.columns if name.lower() == added] == [added]
    assert (
        get_physical_plan(result.where(col(added).isNotNull())).count("ArrowEvalPython")
        <= 1
    )
    rows = collect_records(result)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and rows[-1] == rows[-2]
    assert all(
        row[added] is not None and all(row[name] == name for name in CLASHING_NAMES)
        for row in rows
    )
    null_text_row, empty_text_row = rows[:2]
    assert null_text_row[added] == empty_text_row[added]


@pytest.mark.parametrize("added", OPERATORS)
def test_handles_empty_input_and_invalid_utf8(spark, added):
    assert collect_records(OPERATORS[added](make_documents(spark, []))) == []
    # Synthetic text containing invalid UTF-8 bytes.
    corrupted = make_documents(spark, ["x"]).withColumn(
        "text", unhex(lit("6120ff20c3")).cast("string")
    )
    assert OPERATORS[added](corrupted).select(added).first()[0] is not None
