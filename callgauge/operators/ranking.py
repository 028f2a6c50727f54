"""Ranks, running totals and exact quantiles for groups of any size.

A window function sorts each group in a single task, so it is only used when a count shows that all groups are small.
Otherwise the rows are range-partitioned, each partition is processed independently, and the totals of preceding
partitions are added from an offsets table with one row per partition and group. Group keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgauge.sources.folders import ensure_checkpoint_dir

# Maximum rows of one group in a single task. Also the row limit for broadcasting narrow tables.
TASK_ROWS_SETTING = "spark.callgauge.maxRowsPerTask"
DEFAULT_TASK_ROWS = "100000"

Order = Sequence[str | Column]


def groups_fit_in_task(df: DataFrame, group_cols: Sequence[str] = ()) -> bool:
    """Return whether every group's row count is within the session's per-task limit."""
    max_rows = int(df.sparkSession.conf.get(TASK_ROWS_SETTING, DEFAULT_TASK_ROWS))
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("_rows"))
    return group_sizes.filter(F.col("_rows") > max_rows).isEmpty()


def _range_partition_with_offsets(
    df: DataFrame, group_cols: Sequence[str], order: Order, weight: Column
) -> DataFrame:
    """Range-partition and sort the rows, adding the group's total `weight` in preceding partitions as `_before`."""
    # Range boundaries are sampled, so checkpoint before anything depends on the partition assignment.
    partitioned = (
        df.repartitionByRange(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *group_cols,
            *order
        )
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
        .checkpoint()
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.sum(weight).alias("_held"), F.min("_row").alias("_first"))
        .withColumn(
            "_before",
            F.sum("_held").over(group_window.orderBy("_range")) - F.col("_held"),
        )
        .withColumn("_total", F.sum("_held").over(group_window))
        .checkpoint()
    )
    return partitioned.join(
        F.broadcast(offsets) if groups_fit_in_task(offsets) else offsets,
        [*group_cols, "_range"],
    )


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    dtype: str = "bigint",
    **orders: Order
) -> DataFrame:
    """Add a 1-based row number within each group, in one column per named ordering. Orderings must have no ties."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    if groups_fit_in_task(df, group_cols):
        group_window = Window.partitionBy(*group_cols)
        return df.withColumns(
            {
                name: F.row_number().over(group_window.orderBy(*order)).cast(dtype)
                for name, order in orders.items()
            }
        )
    rank = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast(dtype)
    for name, order in orders.items():
        df = _range_partition_with_offsets(df, group_cols, order, F.lit(1)).select(
            *df.columns, rank.alias(name)
        )
    return df


def with_running_total(
    df: DataFrame, weight: Column, order: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative sum of `weight` through the current row (`so_far`) and the group total (`total`)."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if groups_fit_in_task(df, group_cols):
        running_total = F.sum(weight).over(
            running_window.partitionBy(*group_cols).orderBy(*order)
        )
        return df.withColumns(
            {
                "so_far": running_total,
                "total": F.sum(weight).over(Window.partitionBy(*group_cols)),
            }
        )
    running_total = F.col("_before") + F.sum(weight).over(
        running_window.partitionBy(*group_cols, "_range").orderBy("_row")
    )
    return _range_partition_with_offsets(df, group_cols, order, weight).select(
        *df.columns, running_total.alias("so_far"), F.col("_total").alias("total")
    )


def exact_quantiles(
    value_counts: DataFrame, group_cols: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group from a table of each distinct non-null `value` and its `count`.

    Returns one column per name in `levels`, linearly interpolated at position level * (n - 1) of the sorted
    values. Spark's built-in `percentile` would hold all distinct values of a group in a single task.
    """

    def quantile(level: float) -> Column:
        position = level * (F.col("total") - 1)
        low = F.min(F.when(F.col("so_far") > F.floor(position), F.col("value")))
        high = F.min(F.when(F.col("so_far") > F.ceil(position), F.col("value")))
        return F.when(low == high, low).otherwise(
            low + (high - low) * F.max(position - F.floor(position))
        )

    values = value_counts.select(*group_cols, F.col("value").cast("double"), "count")
    cumulative_counts = with_running_total(
        values, F.col("count"), ["value"], group_cols
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        *(quantile(level).alias(name) for name, level in levels.items())
    )
