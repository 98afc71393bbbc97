"""Learned customer models on Spark ML: churn propensity and value clusters.

Features are per-customer aggregates of the orders (one distributed group-by); training
uses Spark ML's distributed optimizers, so nothing is pulled to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import ci_in, is_delivered
from orderloom.operators import lines_by_order
from orderloom.sources.scratch import Scratch

CHURN_FEATURES = ["recency_days", "order_count", "delivered_value", "avg_order_value", "tenure_days",
                  "cancel_share", "avg_discount", "distinct_products", "lines_per_order"]


def customer_features(customers: DataFrame, orders: DataFrame, items: DataFrame, cutoff: dt.date) -> DataFrame:
    """Behaviour features of every customer from orders dated on or before ``cutoff``."""
    past = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(cutoff)))
    delivered = F.coalesce(is_delivered("order_status"), F.lit(False))
    per_customer = past.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.max("order_date").alias("_last"),
        F.coalesce(F.sum(F.when(delivered, F.col("total_amount"))), F.lit(0)).cast("double").alias("delivered_value"),
        F.avg("total_amount").cast("double").alias("avg_order_value"),
        F.avg(F.coalesce(ci_in("order_status", ["Cancelled", "Refunded", "Failed"]), F.lit(False)).cast("double"))
        .alias("cancel_share"),
        F.avg("discount_percent").cast("double").alias("avg_discount"))
    lines = (lines_by_order(items, "product_id").select("order_id", "product_id")
             .join(past.select("order_id", "customer_id"), "order_id"))
    per_lines = lines.groupBy("customer_id").agg(
        F.countDistinct("product_id").alias("distinct_products"),
        (F.count(F.lit(1)) / F.countDistinct("order_id")).alias("lines_per_order"))
    joined = (customers.select("customer_id", "registration_date")
              .join(per_customer, "customer_id", "inner").join(per_lines, "customer_id", "left"))
    return joined.select(
        "customer_id",
        F.datediff(F.lit(cutoff), F.col("_last")).cast("double").alias("recency_days"),
        F.col("order_count").cast("double").alias("order_count"),
        "delivered_value",
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.datediff(F.lit(cutoff), F.col("registration_date")), F.lit(0)).cast("double").alias("tenure_days"),
        "cancel_share",
        F.coalesce("avg_discount", F.lit(0.0)).alias("avg_discount"),
        F.coalesce("distinct_products", F.lit(0)).cast("double").alias("distinct_products"),
        F.coalesce("lines_per_order", F.lit(0.0)).cast("double").alias("lines_per_order"))


def churn_training_set(customers, orders, items, as_of: dt.date, horizon_days: int = 90) -> DataFrame:
    """Features at ``as_of - horizon`` with ``label`` 1 when the customer then placed no order."""
    cutoff = as_of - dt.timedelta(days=horizon_days)
    later = (orders.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(as_of))
                          & F.col("customer_id").isNotNull())
             .select("customer_id").distinct().withColumn("_ordered_again", F.lit(1)))
    features = customer_features(customers, orders, items, cutoff)
    return (features.join(later, "customer_id", "left")
            .withColumn("label", F.when(F.col("_ordered_again").isNull(), 1.0).otherwise(0.0))
            .drop("_ordered_again"))


def _churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])


def _standardized(features: list[str], mean, std) -> list[Column]:
    """The scaler's output as plain columns (a constant feature contributes 0)."""
    return [((F.col(c) - float(m)) / float(sd)) if sd > 0 else F.lit(0.0)
            for c, m, sd in zip(features, mean, std)]


def _churn_score(model) -> Column:
    """The fitted model's probability of label 1, as a Spark expression.

    Scoring with the coefficients keeps the work in generated code and avoids shipping the
    model object to the executors.
    """
    scaler, lr = model.stages[1], model.stages[2]
    margin = F.lit(float(lr.intercept))
    for weight, value in zip(lr.coefficients.toArray(), _standardized(CHURN_FEATURES, scaler.mean.toArray(),
                                                                       scaler.std.toArray())):
        margin = margin + F.lit(float(weight)) * value
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def _holdout(df: DataFrame, share: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the customer id: ``share`` percent held out."""
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(100))
    return df.where(bucket >= share), df.where(bucket < share)


def churn_model_auc(customers, orders, items, as_of: dt.date, horizon_days: int = 90) -> float:
    """Area under the ROC curve of the churn model on held-out customers."""
    train, test = _holdout(churn_training_set(customers, orders, items, as_of, horizon_days))
    model = _churn_pipeline().fit(train)
    scored = test.select("label", _churn_score(model).alias("score"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(scored)


def churn_propensity_model(customers, orders, items, as_of: dt.date, horizon_days: int = 90) -> DataFrame:
    """Score every ordering customer: the probability of placing no order in the next horizon.

    The model learns from the customers' state ``horizon_days`` before ``as_of`` and what they
    did afterwards, then scores their state at ``as_of``.
    """
    with Scratch() as scratch:
        # Fitting reads the rows many times.
        model = _churn_pipeline().fit(scratch.saved(churn_training_set(customers, orders, items, as_of, horizon_days), "churn_training"))
    current = customer_features(customers, orders, items, as_of)
    scored = current.withColumn("churn_score", _churn_score(model))
    return scored.select(
        "customer_id", F.col("recency_days").cast("int").alias("days_since_last_order"),
        F.col("order_count").cast("bigint").alias("orders_to_date"), "churn_score",
        F.when(F.col("churn_score") >= 0.7, "High").when(F.col("churn_score") >= 0.4, "Medium")
        .otherwise("Low").alias("churn_band"))


def customer_value_clusters(crs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group ordering customers by recency, frequency and spend with k-means.

    Spend is log-scaled and all three are standardized before clustering. Clusters are
    numbered by their mean spend, 1 for the highest. Customers are assigned to the nearest
    of the k learned centres with plain expressions.
    """
    ordering = crs.where((F.col("total_orders") > 0) & F.col("total_revenue").isNotNull()
                         & F.col("days_since_last_order").isNotNull())
    rfm = ordering.select(
        "customer_id", F.col("days_since_last_order").cast("double").alias("recency_days"),
        F.col("total_orders").cast("double").alias("frequency"),
        F.col("total_revenue").cast("double").alias("monetary"),
        (F.signum("total_revenue") * F.log1p(F.abs(F.col("total_revenue").cast("double")))).alias("log_spend"))
    inputs = ["recency_days", "frequency", "log_spend"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="_cluster", k=k, seed=seed)]).fit(rfm)
    scaler, kmeans = model.stages[1], model.stages[2]
    scaled = _standardized(inputs, scaler.mean.toArray(), scaler.std.toArray())
    centres = [c.tolist() for c in kmeans.clusterCenters()]
    distances = [sum(((x - float(v)) * (x - float(v)) for x, v in zip(scaled, centre)), F.lit(0.0))
                 for centre in centres]
    nearest = F.lit(0)
    best = distances[0]
    for i, d in enumerate(distances[1:], start=1):
        nearest = F.when(d < best, F.lit(i)).otherwise(nearest)
        best = F.least(best, d)
    assigned = rfm.withColumn("_cluster", nearest)
    # At most k rows: ranking them in one window is bounded.
    ranks = (assigned.groupBy("_cluster").agg(F.avg("monetary").alias("_mean_spend"))
             .withColumn("value_rank", F.row_number().over(Window.orderBy(F.col("_mean_spend").desc(), "_cluster"))))
    return (assigned.join(F.broadcast(ranks), "_cluster")
            .select("customer_id", F.col("value_rank").cast("int").alias("value_segment"),
                    F.col("recency_days").cast("int").alias("recency_days"),
                    F.col("frequency").cast("bigint").alias("frequency"),
                    F.col("monetary").alias("monetary")))
