"""Storage for DataFrames in which each row holds a whole block of encoded texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.sources.folders import new_scratch_path

# Each row is megabytes in size. Row groups of about one row limit how much writers and readers buffer in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}


def store_blocks(blocks_df: DataFrame) -> DataFrame:
    """Add a unique `block` id and materialize the rows as Parquet in shared scratch storage, for column pruning."""
    spark = blocks_df.sparkSession
    indexed_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
    path = new_scratch_path(spark)
    indexed_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return spark.read.schema(indexed_df.schema).parquet(path)
