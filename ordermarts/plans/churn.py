"""Learned churn probability and a forward-looking lifetime value.

Features come only from orders dated on or before a cutoff: recency, order
count, orders in the last year, tenure, mean gap between orders and net
revenue (log-scaled). The label of a customer is true when it places no
order in the following ``horizon`` days. A logistic regression (Spark ML,
distributed L-BFGS) is fitted on these labels; its probability is the churn
probability. Fitting is deterministic for the same input and settings.

The predicted lifetime value fits the same model one horizon before the
as-of date (so labels are known), scores every customer on features as of
that date, and projects its yearly order rate and order value over a few
years, weighted by the chance it is still active and discounted per year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermarts.plans import rollups
from ordermarts.sources.staging import Staging

DEFAULT_CUTOFF = "1997-08-02"
ACTIVE_SHARE = 0.995
LONG_GAP_DAYS = 180
HORIZON_DAYS = 365
FEATURES = ["recency_days", "frequency", "orders_last_year", "tenure_days", "mean_gap_days",
            "log_net_revenue"]


def customer_features(stg: Staging, cutoff: str) -> DataFrame:
    """Per non-NULL customer with an order on or before ``cutoff``."""
    c = F.to_date(F.lit(cutoff))
    orders = rollups.order_net_values(stg).filter(
        F.col("customer_key").isNotNull() & (F.col("order_date") <= c))
    g = orders.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.count_if(F.col("order_date") > F.date_sub(c, HORIZON_DAYS)).alias("orders_last_year"),
        F.coalesce(F.sum("_net"), F.lit(0)).cast("double").alias("_net"))
    tenure = F.datediff(c, F.col("_first")).cast("double")
    return g.select(
        "customer_key",
        F.datediff(c, F.col("_last")).cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.col("orders_last_year").cast("double").alias("orders_last_year"),
        tenure.alias("tenure_days"),
        (F.datediff(F.col("_last"), F.col("_first")).cast("double")
         / F.greatest(F.col("frequency") - 1, F.lit(1))).alias("mean_gap_days"),
        F.log1p(F.greatest(F.col("_net"), F.lit(0.0))).alias("log_net_revenue"),
        F.col("_net").alias("net_revenue"))


def churn_labels(stg: Staging, cutoff: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Customers with an order in (cutoff, cutoff + horizon]: they did not churn."""
    c = F.to_date(F.lit(cutoff))
    return (stg.orders.filter((F.col("order_date") > c) & (F.col("order_date") <= F.date_add(c, horizon_days)))
            .select("customer_key").distinct().withColumn("_active", F.lit(True)))


def labelled(stg: Staging, cutoff: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    f = customer_features(stg, cutoff)
    lab = churn_labels(stg, cutoff, horizon_days)
    return (f.join(lab, "customer_key", "left")
            .withColumn("label", F.when(F.col("_active"), 0.0).otherwise(1.0)).drop("_active"))


def fit_churn_model(training: DataFrame, reg_param: float = 0.01, max_iter: int = 100):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter, standardization=True)
    return Pipeline(stages=[assembler, lr]).fit(training)


def score(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def churn_probability(stg: Staging, cutoff: str = DEFAULT_CUTOFF,
                      horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Probability that each customer ordering by ``cutoff`` places no order
    in the following ``horizon_days``."""
    data = labelled(stg, cutoff, horizon_days)
    model = fit_churn_model(data)
    return score(model, data).select("customer_key", "churn_probability")


def last_active_day(stg: Staging, share: float = ACTIVE_SHARE) -> str:
    """The last order date before the first gap of more than ``LONG_GAP_DAYS``
    that follows the day by which ``share`` of all orders were placed. All
    ordinary orders count, and a few misdated later ones do not."""
    day = F.percentile_approx(F.unix_date("order_date"), F.lit(share), F.lit(100_000))
    last = stg.orders.agg(F.date_from_unix_date(day)).first()[0]
    later = stg.orders.filter(F.col("order_date") > F.lit(last)).select("order_date").distinct()
    for (date,) in later.sort("order_date").collect():
        if (date - last).days > LONG_GAP_DAYS:
            break
        last = date
    return str(last)


def predicted_clv(stg: Staging, as_of: str | None = None, years: int = 3,
                  discount_rate: float = 0.10) -> DataFrame:
    """Forward-looking value per customer over ``years`` years as of ``as_of``
    (default: see ``last_active_day``)."""
    if as_of is None:
        as_of = last_active_day(stg)
    train_cutoff = str(dt.date.fromisoformat(as_of) - dt.timedelta(days=HORIZON_DAYS))
    model = fit_churn_model(labelled(stg, train_cutoff))
    now = score(model, customer_features(stg, as_of))
    years_observed = F.greatest(F.col("tenure_days"), F.lit(float(HORIZON_DAYS))) / F.lit(365.25)
    rate = F.col("frequency") / years_observed
    value = F.col("net_revenue") / F.col("frequency")
    retain = F.lit(1.0) - F.col("churn_probability")
    annual = rate * value
    factor = sum((retain ** t) / ((1 + discount_rate) ** t) for t in range(1, years + 1))
    return now.select(
        "customer_key", "churn_probability",
        rate.alias("orders_per_year"), value.alias("avg_order_value"),
        (annual * retain).alias("predicted_annual_revenue"),
        (annual * factor).alias("predicted_clv"))
