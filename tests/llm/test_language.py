"""Tests for rank-order language identification against a reference implementation and on held-out documents."""

from collections import Counter

import pytest

from caseweave.llm.jobs import document_languages
from caseweave.llm.language import fit_profiles, identify_language
from caseweave.sources.tables import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_records,
    read_table_records,
)

EXAMPLES = [
    ("en", "The cat sat on the mat, and then the other cat sat there too."),
    ("en", LONG_TEXT),
    ("de", "Über den Wolken ist die Sicht schön, und die Straße ist nicht weit."),
    ("de", "Über den Wolken ist die Sicht schön, und die Straße ist nicht weit."),
    ("el", "Η γάτα κάθεται στο χαλί."),
    ("xx", "123"),
    ("xx", None),
    (None, "zzz zzz zzz"),
]


def ranked_ngrams(text: str, size: int) -> list[str]:
    words = "".join(
        character if character.isalpha() else " " for character in text.lower()
    ).split()
    counts = Counter()
    for word, frequency in Counter(words).items():
        for ngram in [
            f" {word} "[k : k + n] for n in (1, 2, 3) for k in range(len(word) + 3 - n)
        ]:
            counts[ngram] += frequency
    return sorted(
        set(counts) - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def reference_language_match(
    text: str | None, profiles: dict[str, list[str]], top_k: int
) -> tuple[str, float]:
    doc_ngrams = ranked_ngrams(text or "", top_k)
    penalty = max(map(len, profiles.values()))
    if not doc_ngrams:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(rank - profile.index(ngram)) if ngram in profile else penalty
                for rank, ngram in enumerate(doc_ngrams)
            ),
            name,
        )
        for name, profile in profiles.items()
    )
    return language, pytest.approx(1 - distance / (penalty * len(doc_ngrams)))


def test_profiles_and_distances_match_reference(spark):
    profiles = fit_profiles(
        create_small_df(spark, EXAMPLES, "lang string, text string"), size=80
    )
    text_by_language = {
        name: " ".join(text for lang, text in EXAMPLES if lang == name)
        for name in ("de", "el", "en")
    }
    assert profiles == {
        name: ranked_ngrams(text, 80) for name, text in text_by_language.items()
    }

    texts = [*EDGE_CASE_TEXTS, "die schöne Straße", "το χαλί"]
    rows = collect_records(
        identify_language(make_documents(spark, texts), profiles, top=30)
    )
    assert [(row["lang_pred"], row["lang_score"]) for row in rows] == [
        reference_language_match(text, profiles, 30) for text in texts
    ]
    assert [row["lang_pred"] for row in rows[:3] + rows[-2:]] == [
        "und",
        "und",
        "und",
        "de",
        "el",
    ]


def test_breaks_ties_alphabetically_and_returns_undetermined_without_profiles(spark):
    docs = make_documents(spark, ["aa", "ж"])
    assert [
        row["lang_pred"]
        for row in collect_records(identify_language(docs, {"y": ["a"], "x": ["a"]}))
    ] == ["x", "x"]
    assert fit_profiles(make_documents(spark, [])) == {}
    assert [
        row["lang_pred"] for row in collect_records(identify_language(docs, {}))
    ] == ["und", "und"]


def test_held_out_accuracy(spark, medium_dir):
    pairs = zip(
        collect_records(document_languages(spark, medium_dir)),
        read_table_records(medium_dir, "documents"),
        strict=True,
    )
    is_correct = [
        row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]
    ]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.98 * len(is_correct)
