"""Keys without exchange reuse, and sources that lack a column."""

from __future__ import annotations

import pytest

from ordermarts.operators.surrogate_key import with_surrogate_key
from ordermarts.sources.reader import read_source


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_keys_are_gap_free_with_and_without_exchange_reuse(spark, sf001, reuse):
    lines = read_source(spark, sf001, "order_lines").select("l_orderkey", "l_linenumber", "l_partkey")
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        keys = sorted(r.k for r in with_surrogate_key(lines, ["l_orderkey", "l_linenumber"], "k").select("k").collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert keys == list(range(1, lines.count() + 1))


def test_missing_source_column_is_an_error(spark, sf0001, tmp_path):
    read_source(spark, sf0001, "suppliers").drop("s_nationkey").write.parquet(f"{tmp_path}/suppliers.parquet")
    with pytest.raises(ValueError, match="s_nationkey"):
        read_source(spark, str(tmp_path), "suppliers")
