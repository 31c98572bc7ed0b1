"""Exact token counts for byte-level BPE vocabularies, without materializing the tokens."""

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from caseweave.llm.frames import with_struct_fields
from caseweave.llm.texts import map_texts, pieces

# The pre-tokenization pattern of byte-level BPE. Merges never cross a match boundary.
PRETOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRETOKEN_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \n]")

# Each worker caches the token counts of up to this many short pre-tokens, which takes about 120 MB.
MAX_CACHE_ENTRIES = 1_000_000
MAX_CACHED_LENGTH = 32

POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
TOMBSTONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token id per byte, merge rank per pair, merged token id per rank, and special tokens."""

    byte_symbols: list[int]
    ranks: dict[tuple[int, int], int]
    merged: list[int]
    specials: list[str]


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in the `tokenizers` format from `directory`, which defaults to `$TOKENIZER_DIR`."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name), encoding="utf-8"
    ) as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        model.get("ignore_merges"),
        *[
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{name} is not a plain byte-level BPE vocabulary")

    # The format maps printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
    unprintable = [
        byte
        for byte in range(256)
        if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)
    ]
    token_ids = model["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return Vocabulary(
        byte_symbols=[
            token_ids[
                chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            ]
            for byte in range(256)
        ],
        ranks={
            (token_ids[left], token_ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        merged=[token_ids[left + right] for left, right in merges],
        specials=[token["content"] for token in added_tokens],
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, the encoded length of the text excluding BOS and EOS tokens.

    A special token counts as one token wherever it appears. Both counts are 0 for null and empty texts.
    """
    # Python workers reuse their copy of a broadcast variable, so the count cache inside it persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((vars(vocabulary), {}))
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(vocabulary.specials, key=len, reverse=True)))
        or "(?!)"
    )

    def count_batch(texts: Iterator[bytes]) -> Iterator[tuple[int, int]]:
        vocab_fields, cache = broadcast_state.value
        worker_vocab = Vocabulary(**vocab_fields)
        for data in texts:
            parts = special_pattern.split(data.decode(errors="replace"))
            n_tokens = len(parts) - 1
            for part in parts:
                n_tokens += sum(
                    _count_chunk_tokens(chunk, worker_vocab, cache)
                    for chunk in pieces(part, PRETOKEN_BOUNDARY_PATTERN)
                )
            yield len(data), n_tokens

    return with_struct_fields(
        docs, map_texts(text, count_batch, "n_bytes long, n_tokens long")
    )


def count_merges(data: bytes, vocabulary: Vocabulary) -> int:
    """Count the BPE merges in O(n log n) time, always merging the lowest-ranked adjacent pair, leftmost first.

    The symbols form a doubly linked list, and a heap orders the mergeable pairs by rank and position. Stale
    entries, whose pair has changed since they were pushed, are skipped when popped.
    """
    get_rank = vocabulary.ranks.get
    merged = vocabulary.merged
    # The trailing TOMBSTONE is a sentinel for both ends of the list, at indexes len(data) and -1.
    symbols = [*map(vocabulary.byte_symbols.__getitem__, data), TOMBSTONE]
    prev_pos = list(range(-1, len(data)))
    next_pos = list(range(1, len(data) + 2))
    pair_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
    heap = [rank << POSITION_BITS | pos for pos, rank in pair_ranks if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        entry = heappop(heap)
        rank, pos = entry >> POSITION_BITS, entry & POSITION_MASK
        second_pos = next_pos[pos]
        if get_rank((symbols[pos], symbols[second_pos])) != rank:
            continue
        n_merges += 1
        symbol = symbols[pos] = merged[rank]
        symbols[second_pos] = TOMBSTONE
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank((symbols[left], symbol))) is not None:
            heappush(heap, rank << POSITION_BITS | left)
        if (rank := get_rank((symbol, symbols[right]))) is not None:
            heappush(heap, rank << POSITION_BITS | pos)
    return n_merges


def _pretokenize(text: str) -> list[str]:
    # Regex engines disagree on whether recently added Unicode characters are letters, so defer to `tokenizers` for them.
    if not text.replace("\n", "").isprintable() and "Cn" in map(
        unicodedata.category, set(text)
    ):
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]
    return PRETOKEN_PATTERN.findall(text, concurrent=False)


def _count_chunk_tokens(
    text: str, vocabulary: Vocabulary, cache: dict[str, int]
) -> int:
    total = 0
    for pretoken in _pretokenize(text):
        if (n_tokens := cache.get(pretoken)) is None:
            data = pretoken.encode()
            n_tokens = len(data) - count_merges(data, vocabulary)
            if len(data) <= MAX_CACHED_LENGTH:
                if len(cache) >= MAX_CACHE_ENTRIES:
                    cache.clear()
                cache[pretoken] = n_tokens
        total += n_tokens
    return total
