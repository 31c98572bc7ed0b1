"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caseweave.llm.inputs import SCHEMAS
from caseweave.sources.tables import create_small_df, get_table_path

SYLLABLES = "ba be bi da de do ka ke ko la le li ma me mo na ne ni ra re ro sa se so ta te ti".split()

# Column names that collide with the operators' intermediate columns, plus some that need quoting.
CLASHING_NAMES = "key row id hash size shard cell a b count words _salt col least thread a.b `c".split()


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate a text of random pseudowords mixed with English stop words."""
    rng = random.Random(seed)
    pseudowords = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if rng.random() < 0.25 else word
        for word in pseudowords
    )


# Long enough to be processed in multiple chunks.
LONG_TEXT = generate_text(120_000, seed=99)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34",
    "Ünï ÇÖDE İ 漢字 🙂 a\x1cb\x00c",
    "a " * 40,
    LONG_TEXT,
]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids from 0 unless `ids` is given."""
    id_text_pairs = enumerate(texts) if ids is None else zip(ids, texts)
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in id_text_pairs
    ]
    return create_small_df(spark, rows, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame, extra_names: Iterable[str] = ()) -> DataFrame:
    """Add any missing columns from `CLASHING_NAMES` and `extra_names`, each holding its own name as a string."""
    return df.select(
        "*",
        *[
            lit(name).alias(name)
            for name in [*CLASHING_NAMES, *extra_names]
            if name not in df.columns
        ],
    )


def collect_records(df: DataFrame, by: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries, sorted by the `by` column with nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[by] is None, row[by] or 0)
    )


def read_table_records(data_dir: str, name: str) -> list[dict]:
    """Read an input table as dictionaries, sorted by its first column."""
    table = pq.read_table(get_table_path(data_dir, name))
    return table.sort_by(table.column_names[0]).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
