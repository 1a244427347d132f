"""Every job that has reference SQL matches it, on clean and on odd data.

The odd sample holds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import diff, duck_rows, duckdb_connection, spark_rows
from ordermarts import jobs
from ordermarts.oracle import oracle_queries

ORACLE = oracle_queries()


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duckdb_connection(odd_dir)


@pytest.fixture(scope="module")
def small_duck(sf0001):
    return duckdb_connection(sf0001)


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    result = getattr(jobs, name)(spark, odd_dir)
    problem = diff(spark_rows(result), duck_rows(odd_duck, ORACLE[name]))
    assert problem is None, problem


@pytest.mark.parametrize("name", ["order_line_rollup", "fact_order_lines", "customer_rfm",
                                  "supplier_line_margins", "order_lead_times", "source_tests"])
def test_matches_reference_sql_on_small_sample(spark, sf0001, small_duck, name):
    result = getattr(jobs, name)(spark, sf0001)
    problem = diff(spark_rows(result), duck_rows(small_duck, ORACLE[name]))
    assert problem is None, problem
