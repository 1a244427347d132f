"""Publishing, the layered refresh, its stop rules and a rerun after a stop."""

from __future__ import annotations

import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from ordermarts import jobs
from ordermarts.plans.models import LAYERS
from ordermarts.plans.publish import describe_published, publish_table

ALL_MODELS = [m for _, names in LAYERS for m in names]


def test_publish_replaces_whole_table_with_comments(spark, sf0001):
    df = jobs.dim_customers(spark, sf0001)
    first = publish_table(spark, df.limit(3), "dim_customers_copy", " dimensions ",
                          table_comment="first", column_comments={"customer_key": "the key"})
    assert first.schema == "DIMENSIONS" and first.row_count == 3
    second = publish_table(spark, df, "dim_customers_copy", "dimensions", table_comment="second",
                           column_comments={"customer_key": "the key", "nation_name": "nation"})
    assert second.location != first.location
    stored = spark.table("DIMENSIONS.dim_customers_copy")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
    desc = {r.column_name: r for r in describe_published(spark, "DIMENSIONS", "dim_customers_copy").collect()}
    assert desc["customer_key"].column_comment == "the key"
    assert desc["nation_name"].column_comment == "nation"
    assert desc["customer_key"].table_comment == "second"
    assert desc["customer_key"].row_count == df.count()
    assert [r.column_position for r in desc.values()] == list(range(1, len(df.columns) + 1))


def test_every_published_column_has_a_written_description(spark, tiny):
    catalog = jobs.publish_described_tables(spark, tiny).collect()
    assert {r.table_name for r in catalog} == set(ALL_MODELS)
    tables = {r.table_name: r.table_description for r in catalog}
    assert len(set(tables.values())) == len(ALL_MODELS)

    def letters(text):
        return "".join(c for c in text.lower() if c.isalnum())

    for r in catalog:
        for name, text in ((r.table_name, r.table_description), (r.column_name, r.column_description)):
            assert letters(text) and letters(text) != letters(name), r
        assert r.column_name in spark.table(f"{r.schema_name}.{r.table_name}").columns
    assert jobs.publish_described_tables(spark, tiny).collect() == catalog


def test_publishing_again_clears_descriptions(spark):
    rows = spark.range(2)
    publish_table(spark, rows, "described", "staging", table_comment="first", column_comments={"id": "the id"})
    publish_table(spark, rows, "described", "staging")
    (column,) = describe_published(spark, "STAGING", "described").collect()
    assert column.column_comment is None and column.table_comment is None


def test_publish_job_reports_columns(spark, sf0001):
    out = jobs.publish_table_job(spark, sf0001).collect()
    assert [r.column_name for r in out][:2] == ["customer_key", "customer_name"]
    assert all(r.schema_name == "DIMENSIONS" and r.column_comment for r in out)


def test_mart_dependants_skip_after_failed_fact(spark, sf0001):
    out = {r.model: r for r in jobs.build_revenue_mart(spark, sf0001).collect()}
    assert out["fact_line_pricing_analysis"].status == "failed"
    assert {out[m].status for m in ("fact_order_lines", "fact_pricing_analysis",
                                    "fact_shipping_analysis")} == {"skipped"}


class Stop(BaseException):
    """Not an ordinary error: nothing catches the end of a process."""


def test_readers_always_find_a_table_whose_columns_change(spark):
    publish_table(spark, spark.range(3), "changing", "staging")
    stop, problems, seen = threading.Event(), [], set()

    def poll():
        while not stop.is_set():
            try:
                table = spark.table("STAGING.changing")
                seen.add((len(table.columns), table.count()))
            except Exception as error:
                problems.append(error)

    reader = threading.Thread(target=poll)
    reader.start()
    for n in range(4, 10):
        columns = [F.lit(k).alias(f"c{k}") for k in range(n)]
        publish_table(spark, spark.range(n).select("id", *columns), "changing", "staging", column_comments={"c0": "zero"})
    stop.set()
    reader.join()
    assert not problems and seen <= {(1, 3), *((n + 1, n) for n in range(4, 10))}
    assert describe_published(spark, "STAGING", "changing").where("column_comment = 'zero'").count() == 1
