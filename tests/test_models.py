"""The learned churn model: held-out accuracy, determinism and valid outputs."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordermarts import jobs
from ordermarts.plans import churn
from ordermarts.sources.staging import load_staging


def test_churn_model_ranks_held_out_customers(spark, sf001):
    data = churn.labelled(load_staging(spark, sf001), churn.DEFAULT_CUTOFF)
    train = data.filter(F.col("customer_key") % 2 == 0)
    held_out = data.filter(F.col("customer_key") % 2 == 1)
    scored = churn.score(churn.fit_churn_model(train), held_out)
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.70


def test_churn_probability_is_deterministic_and_bounded(spark, sf0001):
    a = sorted(map(tuple, jobs.churn_probability(spark, sf0001).collect()))
    b = sorted(map(tuple, jobs.churn_probability(spark, sf0001).collect()))
    assert a == b and a
    assert all(0.0 <= p <= 1.0 for _, p in a)
    ordering = load_staging(spark, sf0001).orders.filter(
        F.col("customer_key").isNotNull() & (F.col("order_date") <= F.lit(churn.DEFAULT_CUTOFF)))
    assert len(a) == ordering.select("customer_key").distinct().count()


def test_predicted_value_is_not_negative(spark, sf0001):
    rows = jobs.predicted_clv(spark, sf0001).collect()
    assert rows and all(r.predicted_clv >= 0 and 0 <= r.churn_probability <= 1 for r in rows)


def test_misdated_orders_hardly_move_the_as_of_date(spark, sf001):
    orders = load_staging(spark, sf001).orders
    strays = orders.limit(5).withColumn("order_date", F.lit("2035-01-01").cast("date"))
    before = date.fromisoformat(churn.last_active_day(SimpleNamespace(orders=orders)))
    after = date.fromisoformat(churn.last_active_day(SimpleNamespace(orders=orders.unionByName(strays))))
    assert abs((after - before).days) < 10


def test_all_orders_before_the_misdated_ones_count(spark, sf001):
    orders = load_staging(spark, sf001).orders
    last = orders.agg(F.max("order_date")).first()[0]
    strays = orders.limit(5).withColumn("order_date", F.lit("2035-01-01").cast("date"))
    assert churn.last_active_day(SimpleNamespace(orders=orders.unionByName(strays))) == str(last)
