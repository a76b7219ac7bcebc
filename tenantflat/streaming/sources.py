"""Source tables read as unbounded streams of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, source_root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a stream, in file arrival order.

    ``<root>/<name>.parquet`` may be one file or a folder that receives new
    files; the schema is taken from the files present at start.  A micro-batch takes all
    files that wait, unless ``max_files_per_trigger`` is given.
    """
    root = source_root.rstrip("/")
    schema = spark.read.parquet(f"{root}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root}/{name}.parque[t]")
