"""Gap-free keys, data tests and the shape of the physical plans."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermarts import jobs
from ordermarts.operators import quality
from ordermarts.operators.lookups import with_lookups
from ordermarts.operators.surrogate_key import spread_copies, with_row_id, with_surrogate_key
from ordermarts.plans.customer import ntile_from_rank
from ordermarts.plans.revenue import fact_pricing_analysis, numbered_lines, priced_lines, with_money
from ordermarts.sources.staging import load_staging


# --- surrogate keys -------------------------------------------------------------

def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rnd.random() < 0.4  # one leading key holds 40% of the rows
        rows.append((1 if hot else rnd.randint(2, 50), rnd.randint(1, 7), rnd.choice([None, 1, 2, 3]), i % 13))
    rows += [(None, 1, None, 0)] * 5 + [(4, 4, 4, 4)] * 5  # NULL keys and exact repeats
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_surrogate_key_equals_global_row_number(spark, partitions):
    df = spark.createDataFrame(_skewed_rows(), "a long, b int, c int, d int").repartition(partitions)
    keyed = with_surrogate_key(df, ["a", "b", "c"], "k", num_ranges=5)
    got = keyed.collect()
    n = len(got)
    assert sorted(r.k for r in got) == list(range(1, n + 1))
    ordered = sorted(got, key=lambda r: r.k)
    keys = [(r.a is not None, r.a or 0, r.b, r.c is not None, r.c or 0) for r in ordered]
    assert keys == sorted(keys)
    # Same keys as a single-partition row_number whenever the sort keys are unique.
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("a", "b", "c", "d")))
    assert {tuple(r) for r in keyed.collect()} == {tuple(r) for r in expected.select(keyed.columns).collect()}


def test_surrogate_key_independent_of_input_split(spark):
    rows = _skewed_rows(800, seed=3)
    a = with_surrogate_key(spark.createDataFrame(rows, "a long, b int, c int, d int").repartition(2),
                           ["a", "b", "c", "d"], "k").collect()
    b = with_surrogate_key(spark.createDataFrame(list(reversed(rows)), "a long, b int, c int, d int").repartition(7),
                           ["a", "b", "c", "d"], "k").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_hot_group_of_copies_is_spread_and_numbered(spark):
    # Made-up rows: 40% are one identical row, the rest are distinct.
    rows = [(7, "same")] * 4000 + [(i, f"r{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "a long, b string").repartition(3)
    keyed = with_surrogate_key(df, ["a"], "k", num_ranges=8, copies=True)
    got = keyed.collect()
    assert sorted(r.k for r in got) == list(range(1, len(rows) + 1))
    ordered = [r.a for r in sorted(got, key=lambda r: r.k)]
    assert ordered == sorted(ordered)
    assert sorted((r.a, r.b) for r in got) == sorted(rows)
    ranged = spread_copies(df, 8, chunk=500).filter("a = 7 AND b = 'same'")
    tasks = ranged.withColumn("p", F.spark_partition_id()).select("p").distinct().count()
    assert tasks > 1
    assert sorted(r._key_copy for r in ranged.collect()) == list(range(4000))


def test_rows_with_ids_are_numbered_after_one_shuffle(spark, scratch_dir):
    # Made-up rows: 40% are one identical row, the rest are distinct.
    rows = [(7, "same")] * 4000 + [(i, f"r{i}") for i in range(6000)]
    path = os.path.join(scratch_dir, "copies")
    spark.createDataFrame(rows, "a long, b string").write.parquet(path)
    keyed = with_surrogate_key(with_row_id(spark.read.parquet(path)), ["a"], "k", num_ranges=8)
    got = keyed.withColumn("task", F.spark_partition_id()).collect()
    assert keyed.columns == ["k", "a", "b"]
    assert [r.k for r in sorted(got, key=lambda r: (r.a, r.k))] == list(range(1, len(rows) + 1))
    assert sorted((r.a, r.b) for r in got) == sorted(rows)
    assert len({r.task for r in got if r.b == "same"}) > 2
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(a" not in plan and "RoundRobinPartitioning" not in plan


@pytest.mark.parametrize("n", [1, 3, 5, 7, 12, 101])
def test_ntile_from_rank_matches_sql_ntile(spark, n):
    df = spark.range(1, n + 1).withColumn("_n", F.lit(n))
    got = df.select(ntile_from_rank("id", "_n", 5).alias("t"), "id")
    want = df.select(F.ntile(5).over(Window.orderBy("id")).alias("t"), "id")
    assert sorted(got.collect()) == sorted(want.collect())


# --- data tests -------------------------------------------------------------------

def test_checks_find_violations(spark):
    # Made-up rows that break each check.
    df = spark.createDataFrame([(1, "x", 10), (1, "x", 10), (2, None, 20), (None, "y", 30), (None, "y", 30)],
                               "k long, s string, v int")
    assert quality.check_not_null(df, "s").count() == 1
    dup = quality.check_unique(df, "k").collect()
    assert [(r.value, r.occurrences) for r in dup] == [(1, 2)]
    combos = {(r.k, r.s): r.occurrences for r in quality.check_unique_combination(df, ["k", "s"]).collect()}
    assert combos == {(1, "x"): 2, (None, "y"): 2}
    parent = spark.createDataFrame([(2,)], "key long")
    orphans = quality.check_relationship(df, "k", parent, "key").collect()
    assert [(r.orphan_value, r.child_rows) for r in orphans] == [(1, 2)]
    rng = quality.check_accepted_range(df, "t", "v", 15, 25).first()
    assert (rng.rows_checked, rng.failures, rng.status) == (5, 4, "fail")


def test_batched_verdicts_count_failures(spark):
    df = spark.createDataFrame([(1, None), (1, "a"), (2, "b")], "k long, s string")
    checks = [quality.Check("t", "not_null", ("s",)), quality.Check("t", "unique", ("k",)),
              quality.Check("t", "unique_combination", ("k", "s"))]
    v = [(r.check_name, r.failures, r.status) for r in quality.run_checks({"t": df}, checks, spark).collect()]
    assert v == [("not_null", 1, "fail"), ("unique", 1, "fail"), ("unique_combination", 0, "pass")]


def test_freshness_status(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00",)], "t string").select(F.to_timestamp("t").alias("loaded_at"))
    r = quality.check_freshness({"x": df}, "2024-01-02 06:00:00").first()
    assert r.age_hours == 30.0 and r.status == "warn"
    r = quality.check_freshness({"x": df}, "2023-12-31 00:00:00").first()
    assert r.age_hours == -24.0 and r.status == "pass"


# --- plan shape ------------------------------------------------------------------------

FACTS = ["fact_order_lines", "fact_pricing_analysis", "fact_shipping_analysis", "fact_customer_orders",
         "fact_customer_summary", "fact_supplier_performance", "fact_supplier_summary",
         "fact_order_fulfillment", "fact_order_summary", "line_surrogate_keys"]


@pytest.mark.parametrize("name", FACTS)
def test_fact_plans_stay_distributed(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The only single-partition exchange allowed is the one over the small
    # table of per-range row counts of the numbering operator.
    assert plan.count("SinglePartition") <= 1


def test_scans_are_pruned(spark, sf0001):
    plan = jobs.order_line_rollup(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "l_comment" not in plan and "o_comment" not in plan


def test_keys_with_binary_and_map_columns(spark):
    rows = spark.range(20_000).select(
        (F.col("id") % 7).alias("k"), F.sha2(F.col("id").cast("string"), 256).cast("binary").alias("payload"),
        F.create_map(F.lit("a"), F.col("id") % 50).alias("labels"))
    keys = with_surrogate_key(rows.repartition(5), ["k"], "key").select("key", "k").orderBy("key").collect()
    assert [row.key for row in keys] == list(range(1, 20_001))
    assert [row.k for row in keys] == sorted(row.k for row in keys)


# --- lookups ------------------------------------------------------------------------------

def shuffled_for_joins(df, column: str) -> int:
    """How many shuffles by a key carry ``column`` in the physical plan."""
    formatted = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(formatted)
    moved = re.findall(r"^\(\d+\) Exchange *\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plan, re.M)
    return sum(column in columns for columns in moved)


def test_lookups_equal_left_joins(spark):
    rows = spark.createDataFrame([(1, 7, 3), (2, 7, 3), (3, None, 3), (4, 8, None), (5, 9, 4), (5, 9, 4), (6, None, None)],
                                 "id int, a long, b long")
    # 7 has two entries, and 9 has none.
    a = spark.createDataFrame([(7, "x"), (7, "y"), (8, "z"), (None, "null")], "a long, a_name string")
    b = spark.createDataFrame([(3, "p"), (5, "q"), (None, "null")], "b long, b_name string")
    expected = rows.join(a, "a", "left").join(b, "b", "left").select("id", "a", "b", "a_name", "b_name")
    for by in ("a", "id"):
        found = with_lookups(rows, by, {"b": b, "a": a}, rows).select(expected.columns)
        assert Counter(found.collect()) == Counter(expected.collect())


@pytest.fixture
def no_broadcasts(spark):
    """Joins as they are planned for tables too large to broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_fulfillment_lines_are_not_shuffled_to_each_lookup(spark, tiny, no_broadcasts):
    assert shuffled_for_joins(jobs.fact_order_fulfillment(spark, tiny), "extended_price") == 0


def test_supplier_lines_are_not_shuffled_with_their_order_to_each_lookup(spark, tiny, no_broadcasts):
    fact = jobs.fact_supplier_performance(spark, tiny)
    # Once each to their orders and offers, before they are numbered.
    assert shuffled_for_joins(fact, "extended_price") == 4
    assert shuffled_for_joins(fact, "_net") == 0


def test_revenue_facts_share_stored_line_numbers(spark, tiny, tmp_path):
    stg, stored = load_staging(spark, tiny), str(tmp_path / "lines")
    numbered_lines(priced_lines(stg)).write.parquet(stored)
    fact = fact_pricing_analysis(stg, with_money(spark.read.parquet(stored)))
    assert "Exchange" not in fact._jdf.queryExecution().executedPlan().toString()
    assert Counter(fact.collect()) == Counter(jobs.fact_pricing_analysis(spark, tiny).collect())
