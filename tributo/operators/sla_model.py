"""Learning which open alerts will miss their SLA, from the alerts already resolved.

A resolved alert is labelled breached when it took longer than its SLA hours. Features are the
alert's categorical attributes (one-hot encoded), its SLA, exposure, invoice link and the
hour and weekday of creation. A logistic regression is fitted with Spark ML, whose optimiser
aggregates gradients across partitions, so training scales with the cluster rather than a
single machine. Open alerts are then scored with the probability of a breach.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributo.functions.columns import iso_instant

CATEGORICAL = ("type_of_alert", "impact_level", "jurisdiction", "category", "tax_code")
NUMERIC = ("sla_hours_f", "exposure_f", "linked_f", "created_hour", "created_dow")


def alert_features(alerts: DataFrame, as_of) -> DataFrame:
    """Typed instants, the breach label (for resolved alerts) and model inputs."""
    created = iso_instant("creation_date")
    resolved = iso_instant("resolution_date")
    now = F.lit(as_of).cast("timestamp")

    def hours(end):
        return (F.unix_micros(end) - F.unix_micros(created)) / F.lit(3_600_000_000.0)

    out = alerts.withColumn("created_ts", created).withColumn("resolved_ts", resolved)
    for c in CATEGORICAL:
        out = out.withColumn(f"{c}_k", F.coalesce(F.lower(F.trim(c)), F.lit("unknown")))
    return (
        out.withColumn("hours_to_resolve", hours(F.col("resolved_ts")))
        .withColumn("hours_open", hours(now))
        .withColumn("label", F.when(F.col("hours_to_resolve") > F.col("sla_hours"), 1.0).otherwise(0.0))
        .withColumn("sla_hours_f", F.coalesce(F.col("sla_hours").cast("double"), F.lit(0.0)))
        .withColumn("exposure_f", F.coalesce(F.log1p(F.greatest("monetary_exposure", F.lit(0.0))), F.lit(0.0)))
        .withColumn("linked_f", F.coalesce(F.col("has_invoice_linked").cast("double"), F.lit(0.5)))
        .withColumn("created_hour", F.coalesce(F.hour("created_ts").cast("double"), F.lit(0.0)))
        .withColumn("created_dow", F.coalesce(F.dayofweek("created_ts").cast("double"), F.lit(0.0)))
    )


def training_rows(features: DataFrame) -> DataFrame:
    """Resolved alerts whose creation, resolution and SLA are known."""
    return features.where(
        F.col("created_ts").isNotNull() & F.col("resolved_ts").isNotNull() & F.col("sla_hours").isNotNull()
    )


def open_rows(features: DataFrame) -> DataFrame:
    """Alerts without a resolution whose creation is known."""
    return features.where(F.col("resolved_ts").isNull() & F.col("created_ts").isNotNull())


def breach_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_k", outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_breach_model(alerts: DataFrame, as_of) -> PipelineModel:
    return breach_pipeline().fit(training_rows(alert_features(alerts, as_of)))


def held_out_auc(alerts: DataFrame, as_of, seed: int = 7) -> float:
    """Area under the ROC curve of a model fitted on 80% of resolved alerts, on the rest."""
    rows = training_rows(alert_features(alerts, as_of))
    train, test = rows.randomSplit([0.8, 0.2], seed=seed)
    model = breach_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def score_open_alerts(alerts: DataFrame, as_of, threshold: float = 0.5) -> DataFrame:
    """Each open alert with its breach probability, the predicted flag and whether the SLA has
    already passed at ``as_of``."""
    features = alert_features(alerts, as_of)
    # Fitting makes several passes (one per indexed column, then the optimiser's iterations);
    # the resolved alerts' features are cached for them instead of re-deriving each pass.
    train = training_rows(features).cache()
    try:
        model = breach_pipeline().fit(train)
    finally:
        train.unpersist()
    scored = model.transform(open_rows(features))
    return scored.select(
        "alert_id",
        "status",
        "type_of_alert",
        "impact_level",
        "sla_hours",
        F.round("hours_open", 3).alias("hours_open"),
        vector_to_array("probability")[1].alias("breach_probability"),
        (vector_to_array("probability")[1] >= threshold).alias("predicted_breach"),
        (F.col("sla_hours").isNotNull() & (F.col("hours_open") > F.col("sla_hours"))).alias("already_breached"),
    )
