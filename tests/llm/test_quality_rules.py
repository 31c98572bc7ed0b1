"""Tests for the quality rules, checked against a pure Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from caseweave.llm.jobs import quality_rule_verdicts
from caseweave.llm.quality_rules import QualityRule, apply_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    collect_records,
    read_table_records,
)

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_counts(text: str | None) -> dict[str, int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = list(zip(*[words[start:] for start in range(5)]))
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + k
                for pos, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    }


def test_counts_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n", "\n"], k=n)) for n in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a a",
        "a a a a a a",
        generate_text(30_000) + "\n" + generate_text(40),
    ]
    for row, text in zip(
        collect_records(apply_quality_rules(make_documents(spark, texts))),
        texts,
        strict=True,
    ):
        assert reference_counts(text).items() <= row.items()


def test_each_rule_flags_its_violation(spark):
    valid_text = generate_text(100)
    lines = [generate_text(10, seed) for seed in range(10)]
    invalid_text_by_rule = {
        "n_words": "the end of it",
        "mean_word_length": f"{valid_text} {'z' * 2000}",
        "symbol_ratio": valid_text.replace(" of", "## of"),
        "capital_ratio": valid_text.upper(),
        "stop_word_ratio": " ".join(f"word{k}" for k in range(60)),
        "letterless_word_ratio": " ".join([valid_text, *map(str, range(100, 160))]),
        "repeat_word_ratio": f"{valid_text} {valid_text}",
        "dup_line_ratio": "\nmenu\n".join(lines),
        "bullet_line_ratio": "\n".join(f"• {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    rows = collect_records(
        apply_quality_rules(
            make_documents(spark, [valid_text, *invalid_text_by_rule.values()])
        )
    )
    assert [(row["kept"], row["failed_rules"]) for row in rows] == [
        (True, []),
        *[(False, [name]) for name in invalid_text_by_rule],
    ]


def test_thresholds_are_inclusive_and_configurable(spark):
    docs_df = make_documents(spark, [None, "a", "a b", "a b c", "a b c d"])
    result_df = apply_quality_rules(
        docs_df, [QualityRule("n_words", low=2, high=3, from_words=1)]
    )
    assert [row["kept"] for row in collect_records(result_df)] == [
        True,
        False,
        True,
        True,
        False,
    ]
    assert apply_quality_rules(docs_df, []).where("kept").count() == 5
    with pytest.raises(ValueError, match="charm"):
        apply_quality_rules(docs_df, [QualityRule("charm", low=1)])


def test_job_keeps_high_quality_documents_without_udfs_or_aggregation(
    spark, medium_dir
):
    verdicts_df = quality_rule_verdicts(spark, medium_dir)
    assert not re.search("Python|Arrow|Aggregate|Join", get_physical_plan(verdicts_df))
    rows_by_id = {row["doc_id"]: row for row in collect_records(verdicts_df)}
    for doc in read_table_records(medium_dir, "documents"):
        row = rows_by_id[doc["doc_id"]]
        assert reference_counts(doc["text"]).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labeled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in read_table_records(medium_dir, "labels")
    ]
    label_matches = [
        row["kept"] == quality
        for row, quality in labeled_rows
        if not row["base_failed"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
