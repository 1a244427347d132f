"""Approximate sketches against brute-force exact answers, within their error bounds."""

from __future__ import annotations

import math

from compare import duckdb_connection
from ordermarts import jobs


def test_distinct_customers_per_part_within_bound(spark, sf001):
    got = {r.part_key: (r.approx_customers, r.line_count)
           for r in jobs.approx_unique_customers_per_part(spark, sf001).collect()}
    exact = duckdb_connection(sf001).sql("""
        SELECT l.l_partkey, count(DISTINCT h.o_custkey), count(*)
        FROM order_lines l LEFT JOIN order_headers h ON l.l_orderkey = h.o_orderkey
        GROUP BY l.l_partkey""").fetchall()
    assert len(got) == len(exact)
    for part, customers, lines in exact:
        approx, count = got[part]
        assert count == lines
        assert abs(approx - customers) <= max(1, 0.05 * customers), (part, approx, customers)


def test_order_value_quantiles_are_values_of_nearby_rank(spark, sf001):
    rows = jobs.approx_order_value_quantiles(spark, sf001).collect()
    con = duckdb_connection(sf001)
    values = con.sql("""
        WITH o AS (
          SELECT h.o_orderkey, h.o_custkey,
                 CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DOUBLE) AS v
          FROM order_headers h JOIN order_lines l ON l.l_orderkey = h.o_orderkey
          GROUP BY h.o_orderkey, h.o_custkey)
        SELECT lower(c.c_mktsegment) AS seg, o.v
        FROM o LEFT JOIN customers c ON o.o_custkey = c.c_custkey""").fetchall()
    groups: dict = {}
    for seg, v in values:
        groups.setdefault(seg, []).append(v)
    assert {r.market_segment for r in rows} == set(groups)
    for r in rows:
        vs = sorted(groups[r.market_segment])
        n = len(vs)
        assert r.order_count == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in zip((0.25, 0.5, 0.75, 0.9, 0.99), (r.p25, r.p50, r.p75, r.p90, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (r.market_segment, q, got)
            assert any(abs(k - target) <= slack for k in ranks), (r.market_segment, q, ranks[:3], target)
