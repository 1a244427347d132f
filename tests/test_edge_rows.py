"""Hand-computed results on the tiny made-up sources of ``tiny_sources``."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermarts import jobs

day = dt.date


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_customer_geo(spark, tiny):
    g = rows_by(jobs.int_customer_geo(spark, tiny), "customer_key")
    assert g[1]["segment_code"] == "building"
    assert g[3]["nation_key"] is None and g[3]["region_name"] is None
    assert g[2]["region_name"] == "REGION ONE"


def test_calendar_day(spark, tiny):
    d = jobs.dim_date(spark, tiny)
    assert d.count() == 10_000
    r = d.filter("full_date = date'1995-01-01'").first()
    assert (r.day_of_week, r.day_name, r.day_type, r.season, r.week_of_year) == (1, "Sunday", "Weekend", "Winter", 52)
    assert d.agg({"full_date": "max"}).first()[0] == day(2017, 5, 18)


def test_line_pricing(spark, tiny):
    rows = jobs.fact_line_pricing_analysis(spark, tiny).collect()
    assert len(rows) == 1
    a = rows[0]
    assert (a.order_key, a.line_number) == (1, 1)
    assert (a.discount_amount, a.net_revenue, a.tax_amount) == (100.0, 900.0, 45.0)
    assert (a.supplier_cost, a.margin, a.average_selling_point) == (600.0, 300.0, 90.0)
    assert a.margin_pct == pytest.approx(1 / 3)
    assert a.nation_key == 1


def test_pricing_and_shipping_classes(spark, tiny):
    p = jobs.fact_pricing_analysis(spark, tiny).first()
    assert p.discount_category == "Medium Discount"  # exactly 10% is not above 10%
    assert p.pricing_strategy == "Standard Pricing"
    assert p.pricing_fact_key == 1
    s = jobs.fact_shipping_analysis(spark, tiny).first()
    assert (s.shipment_type, s.order_to_ship_season, s.profitability_flag) == ("Domestic", "Same Season", "Profitable")
    assert s.is_international_shipment is False and s.is_target_period is True


def test_order_rollup_with_and_without_lines(spark, tiny):
    o = rows_by(jobs.fact_customer_orders(spark, tiny), "order_key")
    one, two = o[1], o[2]
    assert (one["total_quantity"], one["total_gross_revenue"], one["total_discount_amount"]) == (111.0, 21200.0, 1110.0)
    assert (one["total_net_revenue"], one["total_tax_amount"]) == (20090.0, 45.0)
    assert (one["return_rate"], one["fill_rate"]) == (0.5, 0.5)
    assert two["line_item_count"] == 0 and two["unique_products"] == 0
    assert two["total_net_revenue"] is None and two["order_date_key"] is None
    assert two["is_large_volume_order"] is False and two["has_high_returns"] is False
    assert sorted(r["customer_order_fact_key"] for r in o.values()) == [1, 2]


def test_lifetime_value(spark, tiny):
    c = rows_by(jobs.customer_lifetime_value(spark, tiny), "customer_key")
    assert 3 not in c
    assert c[1]["simple_clv"] == pytest.approx(20090.0)
    assert (c[1]["customer_tier"], c[1]["value_category"]) == ("Silver", "High Value")
    assert c[2]["total_revenue"] is None
    assert (c[2]["customer_tier"], c[2]["value_category"], c[2]["is_high_value"]) == ("Platinum", "Premium Value", None)
    assert c[1]["profit_margin_pct"] == 20.0


def test_customer_summary_skips_customers_without_orders(spark, tiny):
    s = rows_by(jobs.fact_customer_summary(spark, tiny), "customer_key")
    assert sorted(s) == [1, 2]
    assert s[1]["total_orders"] == 1 and s[1]["total_line_items"] == 2
    assert s[2]["total_line_items"] == 0 and s[2]["last_order_date_key"] is None


def test_supplier_performance(spark, tiny):
    f = jobs.fact_supplier_performance(spark, tiny).collect()
    by_line = {(r.order_key, r.line_number): r for r in f}
    a, b, c = by_line[(1, 1)], by_line[(1, 2)], by_line[(9, 1)]
    assert (a.supplier_performance_fact_key, c.supplier_performance_fact_key, b.supplier_performance_fact_key) == (1, 2, 3)
    assert (a.margin_category, a.availability_category) == ("High Margin", "Medium Availability")
    assert a.markup_ratio == pytest.approx(1000 / 60)
    assert b.total_supplier_cost is None and b.margin_category == "Low Margin" and b.order_size_category == "Large Order"
    assert c.unit_price is None and c.net_unit_price is None


def test_supplier_summary(spark, tiny):
    s = rows_by(jobs.fact_supplier_summary(spark, tiny), "supplier_key")
    assert (s[1]["total_orders"], s[1]["unique_customers_served"], s[1]["total_inventory_value"]) == (2, 1, 1200.0)
    assert s[2]["total_inventory_value"] is None and s[2]["total_products_available"] is None


def test_fulfillment_lines(spark, tiny):
    f = {(r.order_key, r.line_number): r for r in jobs.fact_order_fulfillment(spark, tiny).collect()}
    a, b, c = f[(1, 1)], f[(1, 2)], f[(9, 1)]
    assert (a.order_to_ship_days, a.commit_to_ship_days, a.ship_to_receipt_days) == (7, 3, 3)
    assert (a.fulfillment_speed_category, a.commitment_accuracy_category, a.delivery_speed_category) == (
        "Fast Fulfillment", "On Time", "Fast Delivery")
    assert (b.order_to_ship_days, b.commit_to_ship_days, b.ship_to_receipt_days) == (59, 15, 15)
    assert (b.fulfillment_speed_category, b.commitment_accuracy_category, b.delivery_speed_category) == (
        "Delayed Fulfillment", "Significantly Delayed", "Very Slow Delivery")
    assert (b.order_geography_type, b.shipping_method_category) == ("Intra-Regional", "Other")
    assert (c.fulfillment_speed_category, c.order_geography_type) == ("Delayed Fulfillment", "Inter-Regional")
    assert c.is_delayed_fulfillment is False and c.is_fast_fulfillment is False


def test_order_summary(spark, tiny):
    o = rows_by(jobs.fact_order_summary(spark, tiny), "order_key")
    assert (o[1]["order_to_first_ship_days"], o[1]["order_to_last_ship_days"], o[1]["shipping_methods_used"]) == (7, 59, 2)
    assert o[2]["fulfillment_speed_category"] == "Delayed Fulfillment"
    assert o[2]["is_delayed_fulfillment"] is False


def test_relationship_orphans(spark, tiny):
    found = {(r.child_table, r.child_column, r.orphan_value): r.child_rows
             for r in jobs.check_relationships(spark, tiny).collect()}
    assert found[("order_lines", "l_orderkey", 9)] == 1
    assert found[("customers", "c_nationkey", 99)] == 1


def test_quarantine_reasons(spark, tiny):
    q = {(r.order_key, r.line_number): r.reason for r in
         jobs.revenue.orphan_line_quarantine(
             jobs.load_staging(spark, tiny),
             jobs.lines_with_load_time(jobs.read_source(spark, tiny, "order_lines"))).collect()}
    assert q == {(1, 2): "missing_offer", (9, 1): "missing_order"}


def test_reconciliation_differences(spark, tiny):
    r = rows_by(jobs.revenue_reconciliation(spark, tiny), "table_name")
    # Lines with an order: A (900) and B (19190).
    assert r["fact_order_fulfillment"]["difference"] == pytest.approx(0.0)  # C adds 0.00
    assert r["fact_line_pricing_analysis"]["difference"] == pytest.approx(-19190.0)  # B has no offer
    assert r["fact_customer_orders"]["row_count"] == 2


def test_calendar_matches_reference_sql(spark, tiny):
    import os

    from compare import diff, duck_rows, duckdb_connection, spark_rows
    with open(os.path.join(os.path.dirname(__file__), "dim_date.sql")) as f:
        sql = f.read()
    problem = diff(spark_rows(jobs.dim_date(spark, tiny)), duck_rows(duckdb_connection(tiny), sql))
    assert problem is None, problem
