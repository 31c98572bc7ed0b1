"""K-means clustering of cases by activity counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, count, count_if, log1p, row_number

from caseweave.operators.cases import aggregate_cases
from caseweave.operators.event_log import EventLog
from caseweave.operators.skew import lookup_join
from caseweave.sources.storage import materialize

MAX_ATTEMPTS = 10


def cluster_by_intensity(
    log: EventLog, activity_by_column: dict[str, str], k: int, seed: int = 0
) -> DataFrame:
    """Return each case's activity counts and its k-means `cluster`, using ln(1 + count) as features.

    `activity_by_column` maps each output column to the activity it counts. Most cases share their counts with many
    others, so k-means runs on the distinct count profiles, weighted by number of cases.
    """
    count_exprs = {
        name: count_if(col("activity") == activity)
        for name, activity in activity_by_column.items()
    }
    cases = materialize(aggregate_cases(log, **count_exprs))
    profiles = materialize(
        cases.groupBy(*activity_by_column)
        .agg(count("*").alias("n_cases"))
        .sortWithinPartitions(*activity_by_column)
    )
    return lookup_join(
        cases,
        _cluster_profiles(profiles, list(activity_by_column), k, seed),
        list(activity_by_column),
    )


def _cluster_profiles(
    profiles: DataFrame, count_cols: list[str], k: int, seed: int
) -> DataFrame:
    if profiles.count() <= k:
        return profiles.select(
            *count_cols,
            (row_number().over(Window.orderBy(*count_cols)) - 1).alias("cluster"),
        )
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*map(log1p, count_cols)))
    )
    # Random initialization occasionally leaves a cluster empty, so retry with a different seed.
    for attempt in range(MAX_ATTEMPTS):
        k_means = KMeans(
            k=k,
            initMode="random",
            seed=seed + attempt,
            maxIter=100,
            tol=0.01,
            weightCol="n_cases",
        )
        clustered = materialize(
            k_means.fit(features_df)
            .transform(features_df)
            .select(*count_cols, col("prediction").alias("cluster"))
        )
        if clustered.select("cluster").distinct().count() == k:
            return clustered
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_ATTEMPTS} attempts"
    )
