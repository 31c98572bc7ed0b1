"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

N-grams of one to three characters are extracted from lowercased words, each padded with a space on both sides.
Any non-letter is a word separator. Each n-gram is packed into one integer, using 21 bits per character.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
)

from caseweave.llm.frames import column, with_struct_fields
from caseweave.llm.texts import TEXT_CHUNK_LENGTH, map_texts, to_utf8_bytes, values

UNDETERMINED_LANGUAGE = "und"
PROFILE_SIZE = 1000
MAX_DOCUMENT_NGRAMS = 300
# Exceeds the number of real languages. Bounds the model size if the wrong column is passed as the label.
MAX_LANGUAGES = 10_000
NUM_RANKING_SALTS = 64
COUNT_BATCH_BYTES = 4 << 20

CODE_POINT_BITS = 21
CODE_POINT_MASK = (1 << CODE_POINT_BITS) - 1
SPACE_CODE_POINT = ord(" ")


def fit_profiles(
    docs_df: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE
) -> dict[str, list[str]]:
    """Return each language's `size` most frequent n-grams across all its texts, in descending order of frequency.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time. Ties are broken by
    n-gram length (shortest first), then by code point.
    """
    labelled_df = docs_df.select(
        column(lang).cast("string").alias("lang"), to_utf8_bytes(text).alias("text")
    )
    partial_df = labelled_df.where("lang IS NOT NULL").mapInArrow(
        _count_by_language, "lang string, ngram long, n long"
    )
    counts_df = partial_df.groupBy("lang", "ngram").agg((-F.sum("n")).alias("rarity"))
    salted_window = Window.partitionBy(
        "lang", pmod(F.hash("ngram"), lit(NUM_RANKING_SALTS))
    ).orderBy("rarity", "ngram")
    top_per_salt_df = counts_df.withColumn(
        "rank", row_number().over(salted_window)
    ).where(col("rank") <= size)
    top_ngrams = F.slice(sort_array(collect_list(struct("rarity", "ngram"))), 1, size)[
        "ngram"
    ]
    profiles = (
        top_per_salt_df.groupBy("lang")
        .agg(top_ngrams)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {lang} has over {MAX_LANGUAGES} values, so it does not name languages"
        )
    return {
        language: [_unpack_ngram(ngram) for ngram in ngrams]
        for language, ngrams in profiles
    }


def identify_language(
    docs_df: DataFrame,
    profiles: Mapping[str, Sequence[str]],
    text: str = "text",
    top: int = MAX_DOCUMENT_NGRAMS,
) -> DataFrame:
    """Add `lang_pred`, the language whose profile is nearest to the text's `top` n-grams, and `lang_score`.

    Uses the out-of-place distance: the sum of rank differences between the text and the profile, where a missing
    n-gram costs the length of the longest profile. Scores range from 0 (no overlap) to 1 (identical ranking). Ties
    go to the first language in code point order. Texts that are null or have no letters get 'und' with score 0, as
    do all texts if `profiles` is empty.
    """
    languages = sorted(profiles)
    penalty = max([1, *map(len, profiles.values())])
    packed_profiles = [
        np.array([_pack_ngram(ngram) for ngram in profiles[language]], np.int64)
        for language in languages
    ]
    # The last entry is a sentinel for out-of-vocabulary n-grams.
    vocabulary = np.unique(np.concatenate([*packed_profiles, [np.iinfo(np.int64).max]]))
    ranks = np.full((len(vocabulary), len(languages)), penalty + top, np.int32)
    for index, ngrams in enumerate(packed_profiles):
        ranks[vocabulary.searchsorted(ngrams), index] = np.arange(len(ngrams))

    def identify_batch(texts: Iterator[bytes]) -> Iterator[tuple[str, float]]:
        letter_table = _build_letter_table()
        doc_ranks = np.arange(top, dtype=np.int32)[:, None]
        for data in texts:
            ngrams, counts = _count_ngrams(data, letter_table)
            if not len(ngrams) or not languages:
                yield UNDETERMINED_LANGUAGE, 0.0
                continue
            top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:top]]
            indices = vocabulary.searchsorted(top_ngrams)
            indices[vocabulary[indices] != top_ngrams] = -1
            distances = np.minimum(
                np.abs(ranks.take(indices, axis=0) - doc_ranks[: len(indices)]), penalty
            ).sum(axis=0)
            nearest = distances.argmin()
            yield languages[nearest], 1 - int(distances[nearest]) / (
                penalty * len(indices)
            )

    return with_struct_fields(
        docs_df, map_texts(text, identify_batch, "lang_pred string, lang_score double")
    )


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(character) << CODE_POINT_BITS * position
        for position, character in enumerate(reversed(ngram))
    )


def _unpack_ngram(packed: int) -> str:
    return "".join(
        chr(packed >> shift & CODE_POINT_MASK)
        for shift in (2 * CODE_POINT_BITS, CODE_POINT_BITS, 0)
        if packed >> shift
    )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, SPACE_CODE_POINT
    ).astype(np.int64)


def _sum_by_sorted_key(
    sorted_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_first = np.ones(len(sorted_keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    starts = is_first.nonzero()[0]
    return sorted_keys[starts], np.add.reduceat(counts, starts)


def _count_ngrams(
    data: bytes, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, and their counts.

    Only trigrams need sorting. Unigrams and bigrams are their prefixes, so they are already in order.
    """
    padded = f" {data.decode(errors='replace').lower()}  "
    for start in range(0, len(padded) - 2, TEXT_CHUNK_LENGTH):
        code_points = letter_table.take(
            np.frombuffer(
                padded[start : start + TEXT_CHUNK_LENGTH + 2].encode("utf-32-le"), "<u4"
            )
        )
        chunk_trigrams = np.sort(
            code_points[:-2] << 2 * CODE_POINT_BITS
            | code_points[1:-1] << CODE_POINT_BITS
            | code_points[2:]
        )
        chunk_trigrams, chunk_counts = _sum_by_sorted_key(
            chunk_trigrams, np.ones(len(chunk_trigrams), np.int64)
        )
        if start == 0:
            trigrams, counts = chunk_trigrams, chunk_counts
        else:
            order = np.argsort(
                combined := np.concatenate([trigrams, chunk_trigrams]), kind="stable"
            )
            trigrams, counts = _sum_by_sorted_key(
                combined[order], np.concatenate([counts, chunk_counts])[order]
            )
    unigrams = trigrams >> 2 * CODE_POINT_BITS
    bigrams = trigrams >> CODE_POINT_BITS
    first_is_letter = unigrams != SPACE_CODE_POINT
    second_is_letter = bigrams & CODE_POINT_MASK != SPACE_CODE_POINT
    in_word = np.concatenate(
        [first_is_letter, first_is_letter | second_is_letter, second_is_letter]
    )
    return _sum_by_sorted_key(
        np.concatenate([unigrams, bigrams, trigrams])[in_word],
        np.concatenate([counts] * 3)[in_word],
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language. Texts are buffered and counted together to reduce shuffled rows."""
    letter_table = _build_letter_table()
    buffers, n_bytes = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, texts = buffers.popitem()
            ngrams, counts = _count_ngrams(b" ".join(texts), letter_table)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "ngram": ngrams, "n": counts}
            )

    for batch in batches:
        for language, data in zip(values(batch["lang"]), values(batch["text"])):
            buffers[language].append(data)
            n_bytes += len(data) + 1
            if n_bytes >= COUNT_BATCH_BYTES:
                yield from flush()
                n_bytes = 0
    yield from flush()
