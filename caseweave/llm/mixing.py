"""Sample sources to target weights using hash thresholds, without sorting the documents.

A source's target size is a number of full epochs plus a remainder. The remainder is filled by the documents whose
hash is below a threshold. Thresholds increase with the budget, so every smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from caseweave.llm.frames import join_lookup, column
from caseweave.operators.ordering import Ordering, position
from caseweave.operators.skew import lookup_join
from caseweave.sources.storage import materialize

MAX_EPOCHS = 3
HASH_BITS = 60
BUCKET_BITS = 10


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return (`source`, `weight`) rows, assigning `weights` round-robin to sources in code point order, nulls last."""
    sources = materialize(docs.select(column(source).alias("source")).distinct())
    numbered = Ordering(sources, [], ["source"]).scan(sources, number=position())
    weight = lit([float(value) for value in weights])[
        (col("number") - 1) % len(weights)
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    id: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Return one row per `source` and `budget` with `source_size`, `target`, `epochs`, hash `threshold` and `seed`.

    A budget is a multiple of the total corpus size, allocated in proportion to the (`source`, `weight`) rows of
    `weights`. Each target is capped at `max_epochs` times the source's size, and the excess is redistributed to the
    other sources. `epochs` counts full passes only. A source's sampled size is within half a document of its target.

    Null is treated as a regular source. Missing or negative weights and sizes count as 0, and duplicate weights are
    summed. Rows with the same id, including null, are sampled together as a single document.
    """
    if not budgets or min(budgets) < 0:
        raise ValueError("Give at least one budget, and none below 0")
    doc_sizes = materialize(
        docs.select(
            _null_safe_source_key(source).alias("key"),
            _sampling_hash(id, lit(seed)).alias("hash"),
            greatest(column(size).cast("long"), lit(0)).alias("size"),
        )
    )
    weight = F.sum(greatest(col("weight").cast("double"), lit(0.0)))
    weights = weights.groupBy(_null_safe_source_key("source").alias("key")).agg(
        weight.alias("weight")
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
    )
    sources = materialize(
        sources.fillna({"weight": 0.0}).withColumn(
            "cap", col("source_size") * float(max_epochs)
        )
    )

    allocations = [
        struct(
            lit(float(budget)).alias("budget"),
            lit(_compute_size_per_weight(sources, budget)).alias("level"),
        )
        for budget in sorted(set(budgets))
    ]
    targets = (
        sources.select("*", inline(array(*allocations)))
        .selectExpr(
            "key", "budget", "source_size", "least(cap, level * weight) AS target"
        )
        .withColumn("epochs", expr("floor(target / greatest(source_size, 1))"))
    )
    remainders = targets.selectExpr(
        "key", "budget", "target - epochs * source_size AS wanted"
    ).where("wanted > 0")
    plan = targets.join(
        _find_hash_thresholds(doc_sizes.where("size > 0"), remainders),
        ["key", "budget"],
        "left",
    )
    plan = plan.select(
        "key.source", "budget", "source_size", "target", "epochs", "threshold"
    )
    return materialize(plan.fillna({"threshold": 0}).withColumn("seed", lit(seed)))


def with_copy_counts(
    docs: DataFrame,
    plan: DataFrame,
    budget: float = 1.0,
    id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add `source_size`, `target` and `copies`, the number of times the row appears in the planned mix.

    All three are 0 if the source or budget is not in the plan.
    """
    source_plan = struct("source_size", "target", "epochs", "threshold", "seed")
    # Alias the struct to an output column name so the join can't overwrite any other input column.
    plan_lookup = plan.where(col("budget") == budget).select(
        _null_safe_source_key("source").alias("key"), source_plan.alias("copies")
    )
    source_plan = col("copies")
    copies = source_plan["epochs"] + (
        _sampling_hash(id, source_plan["seed"]) < source_plan["threshold"]
    ).cast("long")
    output_columns = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": copies,
    }
    joined = join_lookup(docs, _null_safe_source_key(source), plan_lookup)
    return joined.withColumns(
        {name: coalesce(value, lit(0)) for name, value in output_columns.items()}
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    budget: float = 1.0,
    id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return the mixed corpus: the output of `with_copy_counts` exploded to one row per copy, with a 1-based `epoch`."""
    sampled = with_copy_counts(docs, plan, budget, id, source).where("copies > 0")
    return sampled.withColumn("epoch", explode(sequence(lit(1), col("copies"))))


def _null_safe_source_key(source: str) -> Column:
    """Wrap the source in a struct so that nulls match each other in joins."""
    return struct(column(source).alias("source"))


def _sampling_hash(id: str, seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, column(id)), 64 - HASH_BITS)


def _compute_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the size allocated per unit of weight, redistributing the excess until no more sources hit their cap."""
    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = col("cap") <= col("weight") * size_per_weight
        totals = sources.agg(
            F.sum("source_size").alias("size"),
            count_if(is_capped).alias("n_capped"),
            F.sum(when(is_capped, col("cap")).otherwise(0.0)).alias("given"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_capped <= n_capped or not totals.open_weight:
            return size_per_weight
        size_per_weight = (budget * totals.size - totals.given) / totals.open_weight
        n_capped = totals.n_capped


def _find_hash_thresholds(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold whose cumulative size is closest to `wanted`.

    Each iteration builds a histogram over the next bits of the hash and finds the bucket where the running sum
    exceeds that amount. Only that bucket's rows go into the next iteration, until it contains a single hash.
    """
    thresholds = []
    pending = remainders.withColumn("prefix", lit(0).cast("long"))
    bucket_window = Window.partitionBy("key", "budget").orderBy("bucket")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = shiftright("hash", shift)
        histogram = doc_sizes.groupBy("key", bucket.alias("bucket")).agg(
            F.sum("size").alias("size"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
        boundary_buckets = materialize(
            histogram.withColumn("prefix", shiftright("bucket", BUCKET_BITS))
            .join(pending, ["key", "prefix"])
            .withColumn(
                "wanted",
                col("wanted") - (F.sum("size").over(bucket_window) - col("size")),
            )
            .where("wanted >= 0 AND wanted < size")
        )
        threshold_expr = "lowest + IF(2 * wanted >= size, 1, 0) AS threshold"
        thresholds.append(
            boundary_buckets.where("lowest = highest").selectExpr(
                "key", "budget", threshold_expr
            )
        )
        pending = boundary_buckets.where("lowest < highest").selectExpr(
            "key", "budget", "wanted", "bucket AS prefix"
        )
        if not pending.count():
            break
        bucketed = doc_sizes.withColumn("prefix", bucket)
        doc_sizes = materialize(
            lookup_join(
                bucketed,
                pending.select("key", "prefix"),
                ["key", "prefix"],
                "left_semi",
            )
        )
    return reduce(DataFrame.unionByName, thresholds)
