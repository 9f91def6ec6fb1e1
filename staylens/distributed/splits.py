"""Size input splits by row count rather than by compressed bytes."""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

ROWS_PER_SPLIT = 2_000_000

_split_conf_lock = threading.Lock()


def resize_input_splits(
    df: DataFrame, rows_per_split: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Replan the file scan of ``df`` so that each task reads about ``rows_per_split`` rows.

    Spark splits files by bytes. Calendar data compresses to about one byte per row, so a split may contain
    a hundred million rows, which its task buffers in memory when shuffling into more than 200 partitions.

    No data is shuffled or persisted, so each Parquet row group is still read by a single task. Select
    columns first, because later projections may not be pushed down to the scan.
    """
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows, num_partitions = partition_counts.agg(
        F.sum("count"), F.max("count"), count("*")
    ).first()
    if not total_rows or max_partition_rows <= rows_per_split:
        return df
    spark = df.sparkSession
    # Split size can only be set per session, but an RDD keeps its splits after the config is restored.
    # This RDD stays in the JVM, whereas ``df.rdd`` would serialise every row through Python.
    with _override_split_conf(
        spark, max(num_partitions, math.ceil(total_rows / rows_per_split))
    ):
        scan_rdd = df.select("*")._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(scan_rdd, df._jdf.schema(), False),
        spark,
    )


@contextmanager
def _override_split_conf(spark: SparkSession, num_splits: int) -> Iterator[None]:
    # openCostInBytes also acts as the minimum split size.
    overrides = {
        "spark.sql.files.minPartitionNum": num_splits,
        "spark.sql.files.openCostInBytes": 1,
    }
    with _split_conf_lock:
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
