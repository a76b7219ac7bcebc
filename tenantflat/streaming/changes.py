"""Keep the flat warehouse tables current from streams of changed rows.

Each micro-batch keeps, per key, the version with the greatest ``modified``
(a later arrival wins only if it is newer than what the table holds), builds
the winners' warehouse rows with the batch load's rules against the static
lookup tables, and replaces exactly those entities' rows.  A replayed batch
finds its versions already stored and changes nothing, so a restart from the
checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tenantflat.operators.contracts import AGREEMENT, INTERVENTION, Contract
from tenantflat.plans.loads import agreement_rows, intervention_rows
from tenantflat.session import apply_job_conf, new_run_dir, written
from tenantflat.sinks.warehouse import Warehouse
from tenantflat.sources.catalog import restrict_to_tenants, tenant_list
from tenantflat.sources.tables import AGREEMENTS, CATALOG, INTERVENTIONS, NarrowedSource, ParquetSource
from tenantflat.streaming.runner import run_available
from tenantflat.streaming.sources import stream_table


def _oldest():
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def newest_versions(batch: DataFrame) -> DataFrame:
    """One row per (schema_name, id): the greatest ``modified`` of the batch."""
    order = Window.partitionBy("schema_name", "id").orderBy(
        F.coalesce(F.col("modified"), _oldest()).desc())
    return batch.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")


def _apply_changes(spark: SparkSession, source: ParquetSource, warehouse: Warehouse,
                   contract: Contract, driving_table: str, build, tenants: list[str],
                   batch: DataFrame, batch_id: int, staging_root: str) -> None:
    entity = contract.entity_id
    latest = written(newest_versions(batch), f"{staging_root}/batch_{batch_id}/latest")
    # Only partitions that may hold an entity of the batch are read back.
    stored = (warehouse.read_near(contract, latest.select("schema_name", F.col("id").alias(entity)))
              .select("schema_name", F.col(entity).alias("id"), F.col("modified").alias("_stored"))
              .join(latest.select("schema_name", "id"), ["schema_name", "id"], "left_semi")
              .groupBy("schema_name", "id").agg(F.max("_stored").alias("_stored"), F.lit(True).alias("_known")))
    winners = (latest.join(stored, ["schema_name", "id"], "left")
               .where(F.col("_known").isNull()
                      | (F.coalesce(F.col("modified"), _oldest())
                         > F.coalesce(F.col("_stored"), _oldest())))
               .drop("_stored", "_known"))
    # Materialize the winners once: they feed the rows and the replaced keys.
    winners = written(winners, f"{staging_root}/batch_{batch_id}/winners")
    rows = build(NarrowedSource(source, driving_table, winners), tenants)
    replaced = winners.select("schema_name", F.col("id").alias(entity))
    warehouse.replace_entities(rows, contract, replaced, f"{staging_root}/batch_{batch_id}",
                               entities=replaced)


def _change_stream(spark: SparkSession, source_root: str, contract: Contract,
                   driving_table: str, build, run_root: str | None,
                   warehouse_root: str | None, max_files_per_trigger: int | None) -> DataFrame:
    apply_job_conf(spark)
    run = run_root or new_run_dir(spark, f"{contract.name}-stream")
    warehouse = Warehouse(spark, warehouse_root or f"{run}/warehouse")
    source = ParquetSource(spark, source_root)
    tenants = tenant_list(source.table(CATALOG), driving_table)
    changes = restrict_to_tenants(
        stream_table(spark, source_root, driving_table, max_files_per_trigger), tenants)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _apply_changes(spark, source, warehouse, contract, driving_table, build, tenants,
                       batch, batch_id, f"{run}/staging")

    run_available(changes, run, handle)
    return warehouse.read(contract)


def intervention_change_stream(spark: SparkSession, source_root: str,
                               run_root: str | None = None, warehouse_root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the flat intervention table from the programme-document stream."""
    return _change_stream(spark, source_root, INTERVENTION, INTERVENTIONS, intervention_rows,
                          run_root, warehouse_root, max_files_per_trigger)


def agreement_change_stream(spark: SparkSession, source_root: str,
                            run_root: str | None = None, warehouse_root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the flat agreement table from the agreement stream."""
    return _change_stream(spark, source_root, AGREEMENT, AGREEMENTS, agreement_rows,
                          run_root, warehouse_root, max_files_per_trigger)
