"""Models trained on the operational data with Spark ML.

Features are built with DataFrame expressions and Spark ML transformers, and
training runs distributed over the partitions of the training set.  Held-out
rows are chosen by a hash of the key, so the split is reproducible and does
not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tenantflat.session import apply_job_conf
from tenantflat.sources.tables import AGREEMENTS, INTERVENTIONS, SNAPSHOTS, as_source

HOLDOUT_BUCKETS = 5


def holdout_flag(*keys: str, seed: int = 11) -> Column:
    """True for about one row in ``HOLDOUT_BUCKETS``, by a hash of the key."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(HOLDOUT_BUCKETS)) == 0


def _categorical_stages(columns: list[str]):
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in columns]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in columns],
                            outputCols=[f"{c}_oh" for c in columns], handleInvalid="keep")
    return indexers + [encoder]


# --- signing delay ---------------------------------------------------------

DELAY_CATEGORIES = ["schema_name", "document_type", "agreement_type", "submission_month"]
DELAY_NUMERIC = ["has_population_focus", "is_contingency"]


def signing_features(spark: SparkSession, source_root: str) -> DataFrame:
    """Documents with a submission date and the fields known at submission."""
    source = as_source(spark, source_root)
    docs = source.table(INTERVENTIONS).where(F.col("submission_date").isNotNull())
    agreements = source.table(AGREEMENTS).select(
        "schema_name", F.col("id").alias("agreement_id"), "agreement_type")
    return (docs.join(agreements, ["schema_name", "agreement_id"], "left")
            .select("schema_name", F.col("id").alias("intervention_id"),
                    F.coalesce("document_type", F.lit("?")).alias("document_type"),
                    F.coalesce("agreement_type", F.lit("?")).alias("agreement_type"),
                    F.month("submission_date").cast("string").alias("submission_month"),
                    F.col("population_focus").isNotNull().cast("double")
                    .alias("has_population_focus"),
                    F.coalesce(F.col("contingency_pd"), F.lit(False)).cast("double")
                    .alias("is_contingency"),
                    F.datediff("signed_by_agency_date", "submission_date").cast("double")
                    .alias("label")))


def signing_delay_pipeline() -> Pipeline:
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in DELAY_CATEGORIES] + DELAY_NUMERIC, outputCol="features")
    model = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute",
                         maxIter=40, maxDepth=4, stepSize=0.2, seed=7)
    return Pipeline(stages=_categorical_stages(DELAY_CATEGORIES) + [assembler, model])


@dataclass
class DelayEvaluation:
    model_mae: float
    baseline_mae: float
    holdout_rows: int


def evaluate_signing_delay(spark: SparkSession, source_root: str) -> DelayEvaluation:
    """Mean absolute error on a held-out fifth, against each tenant's median lag."""
    data = signing_features(spark, source_root).where(F.col("label").isNotNull())
    held = holdout_flag("schema_name", "intervention_id")
    train, test = data.where(~held), data.where(held)
    model = signing_delay_pipeline().fit(train)
    medians = train.groupBy("schema_name").agg(
        F.percentile_approx("label", 0.5, 10_000).alias("median"))
    scored = (model.transform(test).join(medians, "schema_name", "left")
              .select(F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("label"))
                      .alias("err"),
                      F.abs(F.coalesce("median", F.lit(0.0)) - F.col("label")).alias("base")))
    row = scored.agg(F.avg("err"), F.avg("base"), F.count(F.lit(1))).collect()[0]
    return DelayEvaluation(float(row[0]), float(row[1]), int(row[2]))


def signing_delay_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Predicted days to agency signature for submitted, still unsigned documents."""
    data = signing_features(spark, source_root)
    model = signing_delay_pipeline().fit(data.where(F.col("label").isNotNull()))
    unsigned = data.where(F.col("label").isNull())
    return model.transform(unsigned).select(
        "schema_name", "intervention_id",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"))


# --- partner rating ---------------------------------------------------------

RATING_CATEGORIES = ["partner_type", "cso_type"]
RATING_NUMERIC = ["total_ct_cp", "total_ct_cy"]


def rating_features(snapshots: DataFrame) -> DataFrame:
    """Snapshots of partners with what a rating is learned from; missing values are values of their own."""
    texts = [F.coalesce(c, F.lit("?")).alias(f"{c}_known") for c in RATING_CATEGORIES]
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(-1e12)).alias(f"{c}_known") for c in RATING_NUMERIC]
    return snapshots.select("schema_name", "partner_id", "snapshot_date", "rating", *texts, *numbers)


def rating_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_known", outputCol=f"{c}_ix", handleInvalid="keep")
                for c in RATING_CATEGORIES]
    features = VectorAssembler(inputCols=[f"{c}_ix" for c in RATING_CATEGORIES] + [f"{c}_known" for c in RATING_NUMERIC],
                               outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, maxBins=64,
                                    minInstancesPerNode=3, seed=7)
    return Pipeline(stages=[*indexers, features, forest])


def partner_rating_classifier(spark: SparkSession, source_root: str) -> DataFrame:
    """Predicted risk rating of partners that lack one, and of a held-out fifth to judge the model by.

    The model learns from type, CSO type and cash transfers in the latest rated snapshot of each partner that
    isn't held out.  No snapshot of a held-out partner is learned from.
    """
    apply_job_conf(spark)
    rows = rating_features(as_source(spark, source_root).table(SNAPSHOTS))
    held = F.pmod("partner_id", F.lit(HOLDOUT_BUCKETS)) == 0
    whole = F.struct(*rows.columns)

    def latest(frame: DataFrame) -> DataFrame:
        return (frame.groupBy("schema_name", "partner_id").agg(F.max_by(whole, "snapshot_date").alias("_latest"))
                .select("_latest.*"))

    wanted = latest(rows).where(held | F.col("rating").isNull())
    known = latest(rows.where(~held & F.col("rating").isNotNull()))
    ratings = sorted(r.rating for r in known.select("rating").distinct().collect())  # a scale of a few grades
    if ratings:
        grade = F.array_position(F.array(*map(F.lit, ratings)), F.col("rating")) - 1
        model = rating_pipeline().fit(known.withColumn("label", grade.cast("double")))
        predicted = F.get(F.array(*map(F.lit, ratings)), F.col("prediction").cast("int"))
        wanted = model.transform(wanted)
    else:
        predicted = F.lit(None).cast("string")
    return wanted.select("schema_name", "partner_id", "rating", predicted.alias("predicted_rating"),
                         F.col("rating").isNull().alias("lacks_rating"))
