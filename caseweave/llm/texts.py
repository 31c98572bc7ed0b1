"""Word counting and helpers for applying Python functions to whole texts in bounded memory."""

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from caseweave.llm.frames import column

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
WHITESPACE_BYTE_PATTERN = re.compile(f"[{WHITESPACE_CHARS}]".encode())

# Processing a text takes many times its size in memory, so long texts are split into chunks of about this length.
TEXT_CHUNK_LENGTH = 1 << 18


def word_count(text: str) -> Column:
    """Count the words in a column, delimited by ASCII whitespace. Null counts as 0."""
    return coalesce(regexp_count(column(text), lit(WORD_PATTERN)), lit(0)).cast("long")


def to_utf8_bytes(text: str) -> Column:
    """Cast a column to UTF-8 bytes, treating null as empty. Binary values reach Python even if they are invalid UTF-8."""
    return coalesce(column(text).cast("string"), lit("")).cast("binary")


def pieces(
    text: bytes | str, boundary: re.Pattern = WHITESPACE_BYTE_PATTERN
) -> Iterator:
    """Yield chunks of about `TEXT_CHUNK_LENGTH`, splitting the text just before a match of `boundary`."""
    start = 0
    while match := boundary.search(text, start + TEXT_CHUNK_LENGTH):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def values(array: pa.Array) -> Iterator:
    """Iterate over an Arrow array without materializing all of its values as Python objects."""
    for start in range(0, len(array), 64):
        yield from array.slice(start, 64).to_pylist()


def map_texts(
    text: str, batch_fn: Callable[[Iterator[bytes]], Iterable[tuple]], schema_ddl: str
) -> Column:
    """Apply `batch_fn`, which yields one tuple per text in a batch, and return a struct column of type `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(batch_fn(values(texts))), arrow_type)

    return arrow_udf(process_batch, schema)(to_utf8_bytes(text))
