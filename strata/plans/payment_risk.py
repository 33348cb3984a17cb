"""How likely a payment attempt is to fail, learnt from earlier attempts.

An attempt is described by what was known when it was made: method, gateway, amount,
hour, and how the customer's and the order's earlier attempts had ended by then. A
logistic regression learns from all settled attempts; its scores are probabilities.
Categories are hashed into a fixed number of features, so no list of them is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import session
from strata.operators.history import totals_before
from strata.plans.context import Run
from strata.plans.silver import valid_rows

FEATURES = ["method", "gateway", "hour", "size", "order_retry", "customer_failures"]
HASHED = 1024
SUCCEEDED = ("SUCCESS", "REFUNDED")


def payment_attempts(run: Run) -> DataFrame:
    """One row per payment that was not deleted: what was known when it was attempted
    (:data:`FEATURES`), its latest ``status``, and ``failed``: 1, 0, or NULL while open.

    Customers are known from the shop's order log, gateways from the payment requests
    in theirs; without such a line they are NULL.
    """
    status = F.upper(F.trim("payment_status"))
    happened = F.coalesce("payment_date_raw", "updated_at_raw")
    rows = valid_rows(run, "payments").where(F.col("payment_id").isNotNull())
    made = F.struct("order_id", F.upper(F.trim("payment_method")).alias("method"), "amount", happened.alias("at"))
    failed = F.when(F.col("status") == "FAILED", 1).when(F.col("status").isin(*SUCCEEDED), 0)
    attempts = (rows.groupBy("payment_id")
                .agg(F.min_by(F.when(~F.col("is_deleted"), made), F.when(~F.col("is_deleted"), F.col("cdc_lsn"))).alias("made"),
                     F.max_by(status, "cdc_lsn").alias("status"), F.max_by("is_deleted", "cdc_lsn").alias("deleted"),
                     F.min(F.when(status.isin("FAILED", *SUCCEEDED), F.col("updated_at_raw"))).alias("settled_at"))
                .where(~F.col("deleted")).select("payment_id", "made.*", "status", failed.alias("failed"), "settled_at"))
    buyers = (valid_rows(run, "app_events_logs").where((F.col("event_name") == "ORDER_CREATED") & F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.min_by("customer_id", "event_time").alias("customer_id")))
    gateways = (valid_rows(run, "payment_gateway_logs").where((F.col("event_name") == "PAYMENT_REQUEST") & F.col("payment_id").isNotNull())
                .groupBy("payment_id").agg(F.min_by("gateway", "event_time").alias("gateway")))
    attempts = run.lake.overwrite(attempts.join(gateways, "payment_id", "left").join(buyers, "order_id", "left"), "gold.payment_attempts_made")
    ended = (attempts.where(F.col("failed").isNotNull())
             .select("order_id", "customer_id", F.col("settled_at").alias("at"), "failed", F.lit(1).alias("ended")))
    known = totals_before(totals_before(attempts, ended, "order_id", "at", ["failed"]), ended, "customer_id", "at", ["failed", "ended"])
    return known.select(
        "payment_id", "order_id", "customer_id", F.timestamp_micros("at").alias("attempted_at"), F.timestamp_micros("settled_at").alias("settled_at"),
        "amount", "status", "failed", "method", "gateway", F.hour(F.timestamp_micros("at")).cast("string").alias("hour"),
        F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("size"),
        (F.col("order_id_failed") > 0).cast("double").alias("order_retry"),
        ((F.col("customer_id_failed") + 1) / (F.col("customer_id_ended") + 10)).alias("customer_failures"))


def score(settled: DataFrame, attempts: DataFrame) -> DataFrame:
    """``attempts`` with their ``failure_probability``, learnt from ``settled`` ones.
    As long as these have all ended alike, it is the same for every attempt.

    The model is stored in a folder of its own and read back: fresh from training it
    refers to its session, which cannot be sent to executors."""
    seen = settled.agg(F.count("failed").alias("all"), F.coalesce(F.sum("failed"), F.lit(0)).alias("failed")).first()
    if seen.failed in (0, seen.all):
        return attempts.withColumn("failure_probability", F.lit((seen.failed + 1) / (seen.all + 2)))
    model = Pipeline(stages=[FeatureHasher(inputCols=FEATURES, outputCol="_features", numFeatures=HASHED),
                             LogisticRegression(featuresCol="_features", labelCol="failed", probabilityCol="_chance",
                                                rawPredictionCol="_raw", predictionCol="_guess", regParam=0.002)]
                     ).fit(settled.where(F.col("failed").isNotNull()))
    stored = session.new_run_root(settled.sparkSession, "payment-model")
    model.save(stored)
    model = PipelineModel.load(stored)
    chance = vector_to_array("_chance")[1]
    return model.transform(attempts).select(*attempts.columns, chance.alias("failure_probability"))


def payment_failure_model(spark, feed_dir: str) -> DataFrame:
    """Payments that are still pending, with the probability that they fail."""
    run = Run.start(spark, feed_dir, "payment-risk")
    attempts = run.lake.overwrite(payment_attempts(run), "gold.payment_attempts")
    return (score(attempts, attempts.where(F.col("status") == "PENDING"))
            .select("payment_id", "order_id", "customer_id", "attempted_at", "method", "gateway", "amount", "failure_probability"))
