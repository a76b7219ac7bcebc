"""Tables that several later steps read, written once to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenantflat.session import new_run_dir


def stored(frame: DataFrame, name: str = "step") -> DataFrame:
    """Write ``frame`` as Parquet below the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, instead of
    computing the rows again.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
