"""Apply a Python function to each small, pre-aggregated group on the executors, as the last step of a mining job."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, inline, sort_array, struct
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_type


def apply_per_group(
    summary: DataFrame,
    by: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `func` on each group's sorted rows, excluding the `by` columns. Its output rows must match `schema`.

    `summary` must already be aggregated to model size, such as one row per activity pair, so that group size
    doesn't grow with the number of cases. Groups are processed in parallel, and there can be any number of them.
    """
    result_type = ArrayType(StructType.fromDDL(schema))
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply_udf(groups: pa.Array) -> pa.Array:
        results = [
            list(func([tuple(row.values()) for row in group]))
            for group in groups.to_pylist()
        ]
        return pa.array(results, arrow_type)

    value_struct = struct(*[name for name in summary.columns if name not in by])
    groups = summary.groupBy(*by).agg(
        sort_array(collect_list(value_struct)).alias("_facts")
    )
    return groups.select(*by, inline(apply_udf("_facts")))
