"""Tests for token counts, checked against the `tokenizers` library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from caseweave.llm.jobs import document_token_counts
from caseweave.llm.token_counts import (
    Vocabulary,
    count_merges,
    count_tokens,
    load_vocabulary,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_records,
    read_table_records,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_token_counts(texts: list[str | None]) -> list[tuple[int, int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    texts = [text or "" for text in texts]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [
        (len(text.encode()), len(encoding)) for text, encoding in zip(texts, encodings)
    ]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    a, b, aa, ab = ord("a"), ord("b"), 256, 257
    vocabulary = Vocabulary(
        list(range(256)), {(a, b): 0, (a, a): 1, (a, aa): 2}, [ab, aa, 258], []
    )
    assert [
        count_merges(data, vocabulary) for data in (b"", b"a", b"aab", b"aaa", b"aaaa")
    ] == [0, 0, 1, 1, 2]


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(2)
    fragments = [
        *" \n\t\r\x1c\x85  '.,é漢🙂²",
        "  ",
        "'s",
        "'LL",
        "the",
        "123",
        "<|endoftext|>",
        "<|end",
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 50_001,
        " " * 5_000,
        "a࢏b \U00010940's\U000323b0'll",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    texts += [
        "".join(chr(rng.choice(code_points)) + rng.choice(fragments) for _ in range(3))
        for _ in range(400)
    ]
    rows = collect_records(
        count_tokens(make_documents(spark, texts), load_vocabulary(TOKENIZER_FILE))
    )
    assert [
        (row["n_bytes"], row["n_tokens"]) for row in rows
    ] == reference_token_counts(texts)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_token_counts_job_matches_reference(spark, small_dir):
    expected = reference_token_counts(
        [doc["text"] for doc in read_table_records(small_dir, "documents")]
    )
    rows = collect_records(document_token_counts(spark, small_dir))
    assert [(row["n_bytes"], row["n_tokens"]) for row in rows] == expected
    assert [row["over_limit"] for row in rows] == [
        n_tokens > 1024 for _, n_tokens in expected
    ]
