"""Heuristic quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from caseweave.llm.frames import column, with_struct_fields
from caseweave.llm.texts import WHITESPACE_CHARS, WORD_PATTERN

REPEAT_NGRAM_SIZE = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
NON_ALPHA_WORD_PATTERN = rf"(?<![^{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?![^{WHITESPACE_CHARS}])"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*+$"

# The commonest function words of English, German, French and Spanish, one language a line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    le la les de des du un une et en est que qui dans pour pas sur au avec ce il ne
    el la los las de del que y en un una es se no por con para al lo como su más
    """.split())

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A count or ratio must lie from `low` to `high`, both included, in texts of at least `from_words` words."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0


# After Rae et al. (2021). Ratios that one or two words can tip apply only to texts that are long enough.
QUALITY_RULES = (
    QualityRule("n_words", low=10),
    QualityRule("mean_word_length", low=2.5, high=12),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("capital_ratio", high=0.5),
    QualityRule("stop_word_ratio", low=0.03, from_words=50),
    QualityRule("letterless_word_ratio", high=0.3),
    QualityRule("repeat_word_ratio", high=0.2),
    QualityRule("dup_line_ratio", high=0.3, from_words=50),
    QualityRule("bullet_line_ratio", high=0.9, from_words=50),
    QualityRule("ellipsis_line_ratio", high=0.3, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    text: str = "text",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts and `RATIOS`, `failed_rules` (the measures that break a rule) and `kept` (none does).

    Words lie between ASCII blanks, and lines count if they have a word. `n_dup_lines` are equal to an earlier line.
    `n_repeat_words` lie in a five-word window that occurs twice or more. A null text is an empty one: its counts
    and ratios are 0, so the default rules reject it. A value exactly on a threshold passes.
    """
    unknown = {rule.measure for rule in rules} - set(RATIOS).union(*RATIOS.values())
    if unknown:
        raise ValueError(f"Rules name unknown measures: {sorted(unknown)}")

    def judge(counts: Column) -> Column:
        ratios = {
            name: counts[part] / greatest(counts[whole], lit(1))
            for name, (part, whole) in RATIOS.items()
        }
        measures = {
            name: counts[name] for pair in RATIOS.values() for name in reversed(pair)
        } | ratios
        failures = [
            when(
                (measures["n_words"] >= rule.from_words)
                & ~measures[rule.measure].between(rule.low, rule.high),
                rule.measure,
            )
            for rule in rules
        ]
        failed = array_compact(array(*failures).cast("array<string>"))
        return _named_struct(
            measures | {"failed_rules": failed, "kept": size(failed) == 0}
        )

    whole = coalesce(column(text), lit(""))
    words = regexp_extract_all(whole, lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = _named_struct({"words": words, "lines": lines})
    counts = _evaluate_once(
        parts,
        lambda split: _compute_text_counts(
            whole, split["words"], split["lines"], sorted(stop_words)
        ),
    )
    return with_struct_fields(docs, _evaluate_once(counts, judge))


def _named_struct(fields: dict[str, Column]) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute `value` once for all its uses in `body`. A plain column would be recomputed for every array element."""
    return transform(array(value), body)[0]


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: list[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(stop_words))
        ),
        "n_letterless_words": regexp_count(text, lit(NON_ALPHA_WORD_PATTERN)),
        "n_repeat_words": when(
            size(words) > REPEAT_NGRAM_SIZE,
            _evaluate_once(_build_word_ngrams(words), _count_repeated_words),
        ).otherwise(0),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }
    return _named_struct({name: count.cast("long") for name, count in counts.items()})


def _build_word_ngrams(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE)
    return transform(
        starts,
        lambda start: concat_ws(
            " ", *[words[start + k] for k in range(REPEAT_NGRAM_SIZE)]
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """The words that repeated windows cover. Sorting puts equal windows side by side; most texts have none."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(ordered, index - 1)["window"], get(ordered, index + 1)["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, k: least(start - get(starts, k - 1), lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(added, lit(0), lambda total, n: total + n)

    ordered = sort_array(
        transform(
            windows,
            lambda window, start: _named_struct({"window": window, "start": start}),
        )
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats, _evaluate_once(_evaluate_once(ordered, repeated_starts), covered)
    ).otherwise(0)
