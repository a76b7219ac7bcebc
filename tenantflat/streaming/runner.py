"""Running a stream to the end of its available input, restartably.

Every stream writes progress to a checkpoint folder under its run folder in
the shared scratch space.  Micro-batch results are written by
``foreachBatch`` to ``batches/batch_id=<n>`` with overwrite, so a batch that
is replayed after a failure replaces its own output instead of adding to it:
together with the checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, types as T


def run_available(stream: DataFrame, run_root: str,
                  handle_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now, then stop."""
    query = (stream.writeStream
             .foreachBatch(handle_batch)
             .outputMode(output_mode)
             .option("checkpointLocation", f"{run_root.rstrip('/')}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def batch_writer(run_root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that stores each batch idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{run_root.rstrip('/')}/batches/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, run_root: str, schema: T.StructType) -> DataFrame:
    """All stored batch outputs (empty when nothing arrived yet)."""
    path = f"{run_root.rstrip('/')}/batches"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
