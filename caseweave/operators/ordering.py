"""Window functions that stay parallel under data skew.

A standard window sorts each group in a single task. `Ordering` splits skewed groups into contiguous segments at
sampled boundaries, evaluates the window within each segment and merges in one summary row per segment. The
boundaries only affect load balancing: results always match those of the standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc_nulls_first,
    expr,
    from_json,
    greatest,
    lag,
    last,
    lead,
    left,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from caseweave.operators.skew import (
    SkewedKeys,
    find_skewed_keys,
    fits_broadcast,
    repartition_if_large,
)
from caseweave.sources.storage import materialize

SEGMENT_COLUMN = "_segment"
SAMPLES_PER_SEGMENT = 16
MAX_BOUNDARY_TEXT_LENGTH = 1024
MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Windows:
    """Ascending and descending window specs with the same partitioning."""

    forward: WindowSpec
    backward: WindowSpec

    @classmethod
    def over(
        cls, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> "Windows":
        """Build both window specs. The forward order is ascending with nulls last."""
        window = Window.partitionBy(*partition_cols)
        return cls(
            window.orderBy(*map(asc_nulls_last, order_cols)),
            window.orderBy(*map(desc_nulls_first, order_cols)),
        )


@dataclass(frozen=True)
class SegmentedWindowFunction:
    """A window function that can be evaluated per segment and merged across segments.

    `local` evaluates it within a segment. `summary` aggregates a segment, given the rows' sort key. `carry`
    combines the summaries across segments, and `merge` combines a row's local value with the carried value.
    """

    local: Callable[[Windows], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, Windows], Column]
    merge: Callable[[Column, Column, Windows], Column]


def running_sum(value: Column) -> SegmentedWindowFunction:
    """Compute the cumulative sum up to and including the current row."""
    return SegmentedWindowFunction(
        local=lambda windows: F.sum(value).over(
            windows.forward.rowsBetween(*CUMULATIVE_FRAME)
        ),
        summary=lambda _: F.sum(value),
        carry=lambda summaries, windows: F.sum(summaries).over(
            windows.forward.rowsBetween(*PRECEDING_FRAME)
        ),
        merge=lambda local, carried, _: coalesce(local + carried, local, carried),
    )


def position() -> SegmentedWindowFunction:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def _group_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> SegmentedWindowFunction:
    return SegmentedWindowFunction(
        local=lambda windows: agg_func(value).over(
            windows.forward.rowsBetween(*UNBOUNDED_FRAME)
        ),
        summary=lambda _: agg_func(value),
        carry=lambda summaries, windows: agg_func(summaries).over(
            windows.forward.rowsBetween(*UNBOUNDED_FRAME)
        ),
        merge=lambda local, carried, _: coalesce(carried, local),
    )


def group_sum(value: Column) -> SegmentedWindowFunction:
    """Compute the sum over the entire group."""
    return _group_aggregate(F.sum, value)


def group_min(value: Column) -> SegmentedWindowFunction:
    """Compute the minimum over the entire group."""
    return _group_aggregate(F.min, value)


def earlier_max(value: Column) -> SegmentedWindowFunction:
    """Compute the maximum over all preceding rows, excluding the current row."""
    return SegmentedWindowFunction(
        local=lambda windows: F.max(value).over(
            windows.forward.rowsBetween(*PRECEDING_FRAME)
        ),
        summary=lambda _: F.max(value),
        carry=lambda summaries, windows: F.max(summaries).over(
            windows.forward.rowsBetween(*PRECEDING_FRAME)
        ),
        merge=lambda local, carried, _: greatest(local, carried),
    )


def _last_preceding_summary(summaries: Column, window: WindowSpec) -> Column:
    return last(summaries, ignorenulls=True).over(window.rowsBetween(*PRECEDING_FRAME))


def last_known(value: Column) -> SegmentedWindowFunction:
    """Return the last non-null value before the current row."""
    return SegmentedWindowFunction(
        local=lambda windows: _last_preceding_summary(value, windows.forward),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summaries, windows: _last_preceding_summary(
            summaries, windows.forward
        ),
        merge=lambda local, carried, _: coalesce(local, carried),
    )


def next_known(value: Column) -> SegmentedWindowFunction:
    """Return the first non-null value after the current row."""
    return SegmentedWindowFunction(
        local=lambda windows: _last_preceding_summary(value, windows.backward),
        summary=lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summaries, windows: _last_preceding_summary(
            summaries, windows.backward
        ),
        merge=lambda local, carried, _: coalesce(local, carried),
    )


def previous(value: Column) -> SegmentedWindowFunction:
    """Return the value from the previous row, like `lag`."""
    return SegmentedWindowFunction(
        local=lambda windows: lag(value).over(windows.forward),
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda summaries, windows: lag(summaries).over(windows.forward),
        merge=lambda local, carried, windows: when(
            lag(lit(True)).over(windows.forward), local
        ).otherwise(carried),
    )


def following(value: Column) -> SegmentedWindowFunction:
    """Return the value from the next row, like `lead`."""
    return SegmentedWindowFunction(
        local=lambda windows: lead(value).over(windows.forward),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda summaries, windows: lead(summaries).over(windows.forward),
        merge=lambda local, carried, windows: when(
            lead(lit(True)).over(windows.forward), local
        ).otherwise(carried),
    )


class Ordering:
    """A skew-aware window partitioned by `keys` and sorted by `order_cols`, ascending with nulls last.

    Empty `keys` gives a global order. `df` is only sampled, once and on first use. The ordering can then be
    applied to any DataFrame with these columns, such as a filtered or enriched version of `df`. If the skewed
    keys are already known, pass them as `heavy` to skip a sampling scan.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        heavy: SkewedKeys | None = None,
    ):
        self._rows = df
        self._known_heavy = heavy
        self.keys = list(keys)
        self.order = list(order_cols)

    @cached_property
    def heavy(self) -> SkewedKeys:
        """The skewed keys whose groups are split into segments."""
        return (
            find_skewed_keys(self._rows, self.keys)
            if self._known_heavy is None
            else self._known_heavy
        )

    def sort_fields(self) -> list[Column]:
        """Return the fields of the sort key struct. Structs sort nulls first, so each column gets an is-null flag."""
        fields = [
            field for name in self.order for field in (f"`{name}` IS NULL", f"`{name}`")
        ]
        return [expr(f"{field} AS sort_{index}") for index, field in enumerate(fields)]

    def scan(
        self,
        df: DataFrame,
        within: Sequence[str] = (),
        **window_funcs: SegmentedWindowFunction,
    ) -> DataFrame:
        """Add one column per window function. `within` lists additional partition columns.

        If there are skewed keys, `df` is read twice, so an expensive input should be materialized first.
        """
        partition_cols = [*self.keys, *within]
        if not self.heavy:
            windows = Windows.over(partition_cols, self.order)
            df = repartition_if_large(df, self.keys, self.heavy.n_rows)
            return df.withColumns(
                {name: func.local(windows) for name, func in window_funcs.items()}
            )

        segmented_df = self._with_segments(df)
        carry_df = self._carried(segmented_df, partition_cols, window_funcs)
        # The row count is bounded by skewed keys plus boundaries, so broadcasting is safe. With `within`, check the size.
        if within:
            carry_df = materialize(carry_df)
        if not within or fits_broadcast(carry_df):
            carry_df = broadcast(carry_df)
        join_conditions = [
            col(name).eqNullSafe(col(f"_of_{name}")) for name in partition_cols
        ]
        join_conditions.append(col(SEGMENT_COLUMN) == col(f"_of_{SEGMENT_COLUMN}"))
        joined_df = repartition_if_large(
            segmented_df.join(carry_df, join_conditions, "left"),
            [*partition_cols, SEGMENT_COLUMN],
            self.heavy.n_rows,
        )
        windows = Windows.over([*partition_cols, SEGMENT_COLUMN], self.order)
        merged_cols = {
            name: func.merge(func.local(windows), col(f"_carried_{name}"), windows)
            for name, func in window_funcs.items()
        }
        return joined_df.withColumns(merged_cols).drop(
            SEGMENT_COLUMN, *carry_df.columns
        )

    def _carried(
        self,
        segmented_df: DataFrame,
        partition_cols: list[str],
        window_funcs: dict[str, SegmentedWindowFunction],
    ) -> DataFrame:
        """Compute each window function's carry-over value for every segment of a skewed group."""
        sort_key = struct(*self.sort_fields())
        segment_windows = Windows.over(partition_cols, [SEGMENT_COLUMN])
        return (
            segmented_df.where(self.heavy.holds_row())
            .groupBy(*partition_cols, SEGMENT_COLUMN)
            .agg(
                *[
                    func.summary(sort_key).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
            .select(
                *[
                    col(name).alias(f"_of_{name}")
                    for name in [*partition_cols, SEGMENT_COLUMN]
                ],
                *[
                    func.carry(col(name), segment_windows).alias(f"_carried_{name}")
                    for name, func in window_funcs.items()
                ],
            )
        )

    def _with_segments(self, df: DataFrame) -> DataFrame:
        """Add each row's segment id: the number of boundaries at or before its range key.

        Non-skewed groups fall between boundaries and are not split. The binary search is unrolled into one
        projection per step, which keeps it within whole-stage codegen.
        """
        boundaries, n_boundaries = self._cuts
        df = df.withColumns(
            {"_place": self._place, "_cuts": boundaries, SEGMENT_COLUMN: lit(0)}
        )
        for stride in [1 << bit for bit in reversed(range(n_boundaries.bit_length()))]:
            step_sql = f"{SEGMENT_COLUMN} + IF(get(_cuts, {SEGMENT_COLUMN} + {stride - 1}) <= _place, {stride}, 0)"
            df = df.withColumn(SEGMENT_COLUMN, expr(step_sql))
        return df.drop("_place", "_cuts")

    @cached_property
    def _place(self) -> Column:
        """A row's range key (group hash and sort key), made nullable so comparing it to a boundary needs no cast."""
        range_key = struct(self.heavy.key_hash().alias("key_hash"), *self.sort_fields())
        return range_key.cast(
            self._rows.select(range_key).schema[0].dataType.toNullable()
        )

    @cached_property
    def _cuts(self) -> tuple[Column, int]:
        """Evenly spaced segment boundaries for the skewed rows, as a sorted array literal, and their count.

        The sample has `SAMPLES_PER_SEGMENT` rows per segment, so `MAX_SPLITS` bounds its size. Using a literal
        keeps segment assignment deterministic across repeated reads and task retries.
        """
        sample_fraction = min(1.0, SAMPLES_PER_SEGMENT / self.heavy.rows_per_part)
        stride = max(1, round(self.heavy.rows_per_part * sample_fraction))
        sample_df = (
            self._rows.select(*self.keys, *self.order)
            .where(self.heavy.holds_row())
            .sample(sample_fraction, seed=0)
        )
        # A boundary need not match an actual row, so truncate long strings. This also limits the literal's size.
        string_cols = [
            name
            for name, dtype in sample_df.dtypes
            if dtype == "string" and name not in self.keys
        ]
        sample_df = sample_df.withColumns(
            {name: left(name, lit(MAX_BOUNDARY_TEXT_LENGTH)) for name in string_cols}
        )
        range_keys = sort_array(collect_list(self._place))
        boundaries_df = sample_df.agg(
            F.filter(range_keys, lambda _, index: (index + 1) % stride == 0).alias(
                "cuts"
            )
        )
        boundaries_json, n_boundaries = boundaries_df.select(
            to_json("cuts", MICROSECOND_JSON_OPTIONS), size("cuts")
        ).first()
        return (
            sort_array(
                from_json(
                    lit(boundaries_json),
                    boundaries_df.schema["cuts"].dataType,
                    MICROSECOND_JSON_OPTIONS,
                )
            ),
            n_boundaries,
        )
