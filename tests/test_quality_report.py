"""The full quality report: one verdict per declared check."""

from __future__ import annotations

from ordermarts import jobs
from ordermarts.plans.declared_checks import ALL_CHECKS
from ordermarts.plans.publish import publish_table


def test_clean_sources_pass_every_check(spark, tiny):
    publish_table(spark, spark.range(3), "stg_region", "STAGING")
    rows = jobs.quality_report(spark, tiny).collect()
    # The published table is still the made-up one from above.
    assert spark.table("STAGING.stg_region").columns == ["id"]
    assert len(rows) == len(ALL_CHECKS) == 124
    assert [(r.table_name, r.check_name, r.column_names) for r in rows] == [
        (c.table, c.kind, c.column_names) for c in ALL_CHECKS]
    failing = [(r.table_name, r.check_name, r.column_names) for r in rows if r.status != "pass"]
    # The made-up sources break no declared check (an unknown nation is a
    # relationship problem, which the declared checks do not cover).
    assert failing == []
