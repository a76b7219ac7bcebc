"""How central people are among those they work with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenantflat.session import checkpoint_partitioned, ensure_checkpoint_dir
from tenantflat.sources.tables import AGENCY_LINKS, as_source

DOCUMENT = ["schema_name", "intervention_id"]


def _passed_on(by_user: DataFrame, by_document: DataFrame, users: DataFrame) -> DataFrame:
    """What each user gets when everyone deals out their step over their documents, and these over their users."""
    given = users.select("user_id", (F.col("step") / F.col("documents")).alias("part"))
    pools = by_user.join(given, "user_id").groupBy(*DOCUMENT).agg(F.avg("part").alias("part"))
    return by_document.join(pools, DOCUMENT).groupBy("user_id").agg(F.sum("part").alias("received"))


def focal_point_centrality(spark: SparkSession, source_root: str, restart: float = 0.15,
                           accuracy: float = 1e-4) -> DataFrame:
    """The share of visits that a random walk over shared documents pays to each agency user.

    The walk goes from a user to one of their documents and on to one of its users, or, with probability
    ``restart``, to any user.  Users with a high score tie others together, so their handover
    needs most care.  Repeated links count once.

    The shares solve a linear system that is symmetric once they are divided by the users' numbers of documents, so
    conjugate gradients find them in few rounds.  They end once no user's equation is off by more than
    ``accuracy`` times the least possible score, and then every score is that close to its exact value, in proportion.

    Links are kept twice, partitioned by user and by document, so that a round shuffles amounts but no links.
    """
    ensure_checkpoint_dir(spark)
    links = as_source(spark, source_root).table(AGENCY_LINKS).select(*DOCUMENT, "user_id").dropna().distinct()
    by_document = checkpoint_partitioned(links, *DOCUMENT)
    by_user = checkpoint_partitioned(by_document, "user_id")
    degrees = by_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("documents"))
    total = degrees.agg(F.count(F.lit(1)).alias("users"), F.sum("documents").alias("links")).first()
    if not total.users:
        return degrees.select("user_id", F.lit(0.0).alias("score"))

    def summed(column: str):
        return F.sum(F.col("gap") * F.col(column) / F.col("documents"))

    # Without restarts, visits are in proportion to documents: the walk leaves these scores as they are.
    least = restart / total.users
    users = (degrees.withColumn("score", F.col("documents") / F.lit(float(total.links)))
             .withColumn("gap", F.lit(least) - restart * F.col("score"))
             .withColumn("step", F.col("gap")).checkpoint())
    worst, size = users.agg(F.max(F.abs("gap")), summed("gap")).first()
    while worst > accuracy * least:
        moved = (users.join(_passed_on(by_user, by_document, users), "user_id")
                 .withColumn("change", F.col("step") - (1 - restart) * F.col("received")).drop("received").checkpoint())
        length = size / moved.agg(F.sum(F.col("step") * F.col("change") / F.col("documents"))).first()[0]
        moved = moved.select("user_id", "documents", (F.col("score") + length * F.col("step")).alias("score"),
                             (F.col("gap") - length * F.col("change")).alias("gap"), "step")
        before = size
        worst, size = moved.agg(F.max(F.abs("gap")), summed("gap")).first()
        users = moved.withColumn("step", F.col("gap") + size / before * F.col("step"))
    return users.select("user_id", (F.col("score") + F.col("gap")).alias("score"))
