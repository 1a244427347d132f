"""The declared data tests of every source and built table.

26 tests on the raw sources and 98 on the built tables: not-NULL and
uniqueness of keys, and the declared grain of each table.
"""

from __future__ import annotations

from ordermarts.operators.quality import Check


def _table(table: str, not_null: tuple[str, ...] = (), unique: tuple[str, ...] = (),
           combos: tuple[tuple[str, ...], ...] = ()) -> list[Check]:
    return ([Check(table, "not_null", (c,)) for c in not_null]
            + [Check(table, "unique", (c,)) for c in unique]
            + [Check(table, "unique_combination", tuple(cs)) for cs in combos])


SOURCE_CHECKS: list[Check] = [
    *_table("customers", ("c_custkey", "c_name", "c_nationkey"), ("c_custkey",)),
    *_table("order_headers", ("o_orderkey", "o_custkey"), ("o_orderkey",)),
    *_table("order_lines", ("l_orderkey", "l_partkey", "l_suppkey")),
    *_table("suppliers", ("s_suppkey", "s_name", "s_nationkey"), ("s_suppkey",)),
    *_table("nations", ("n_nationkey", "n_name", "n_regionkey"), ("n_nationkey",)),
    *_table("parts", ("p_partkey", "p_name"), ("p_partkey",)),
    *_table("partsupp", ("ps_partkey", "ps_suppkey")),
    *_table("regions", ("r_regionkey", "r_name"), ("r_regionkey",)),
]

STAGING_CHECKS: list[Check] = [
    *_table("stg_customers", ("customer_key", "customer_name", "nation_key"), ("customer_key",)),
    *_table("stg_orders", ("order_key", "customer_key"), ("order_key",)),
    *_table("stg_lineitem", ("order_key", "part_key", "supplier_key"),
            combos=(("order_key", "line_number"),)),
    *_table("stg_part", ("part_key", "part_name"), ("part_key",)),
    *_table("stg_partsupp", ("part_key", "supplier_key"), combos=(("part_key", "supplier_key"),)),
    *_table("stg_supplier", ("supplier_key", "supplier_name", "nation_key"), ("supplier_key",)),
    *_table("stg_nation", ("nation_key", "nation_name", "region_key"), ("nation_key",)),
    *_table("stg_region", ("region_key", "region_name"), ("region_key",)),
]

INTERMEDIATE_CHECKS: list[Check] = [
    *_table("int_customer_geo", unique=("customer_key",)),
    *_table("int_lineitem_orders", combos=(("order_key", "line_number"),)),
    *_table("int_product_supplier_cost", combos=(("part_key", "supplier_key"),)),
]

DIMENSION_CHECKS: list[Check] = [
    *_table("dim_customers", ("customer_key", "customer_name"), ("customer_key",)),
    *_table("dim_product", ("part_key", "part_name"), ("part_key",)),
    *_table("dim_supplier", ("supplier_key", "supplier_name"), ("supplier_key",)),
    *_table("dim_geo", ("nation_key", "nation_name", "region_key", "region_name"), ("nation_key",)),
    *_table("dim_date", ("date_key", "full_date", "year", "month", "day"), ("date_key",)),
]

REVENUE_CHECKS: list[Check] = [
    *_table("fact_line_pricing_analysis", combos=(("order_key", "line_number"),)),
    *_table("fact_order_lines", ("order_fact_key", "order_key", "line_number"), ("order_fact_key",),
            (("order_key", "line_number"),)),
    *_table("fact_pricing_analysis", ("pricing_fact_key", "order_key", "line_number"),
            ("pricing_fact_key",), (("order_key", "line_number"),)),
    *_table("fact_shipping_analysis", ("shipping_fact_key", "order_key", "line_number"),
            ("shipping_fact_key",), (("order_key", "line_number"),)),
]

CUSTOMER_CHECKS: list[Check] = [
    *_table("fact_customer_orders", ("customer_order_fact_key", "order_key", "customer_key"),
            ("customer_order_fact_key", "order_key")),
    *_table("fact_customer_summary", ("customer_summary_fact_key", "customer_key"),
            ("customer_summary_fact_key", "customer_key")),
    *_table("customer_lifetime_value", ("customer_key",), ("customer_key",)),
]

SUPPLIER_CHECKS: list[Check] = [
    *_table("fact_supplier_performance",
            ("supplier_performance_fact_key", "supplier_key", "order_key", "line_number"),
            ("supplier_performance_fact_key",), (("supplier_key", "order_key", "line_number"),)),
    *_table("fact_supplier_summary", ("supplier_summary_fact_key", "supplier_key"),
            ("supplier_summary_fact_key", "supplier_key")),
]

ORDER_CHECKS: list[Check] = [
    *_table("fact_order_fulfillment", ("order_fulfillment_fact_key", "order_key", "line_number"),
            ("order_fulfillment_fact_key",), (("order_key", "line_number"),)),
    *_table("fact_order_summary", ("order_summary_fact_key", "order_key", "customer_key"),
            ("order_summary_fact_key", "order_key")),
]

MODEL_CHECKS: list[Check] = (STAGING_CHECKS + INTERMEDIATE_CHECKS + DIMENSION_CHECKS
                             + REVENUE_CHECKS + CUSTOMER_CHECKS + SUPPLIER_CHECKS + ORDER_CHECKS)

ALL_CHECKS: list[Check] = SOURCE_CHECKS + MODEL_CHECKS


def checks_for(table: str) -> list[Check]:
    return [c for c in MODEL_CHECKS if c.table == table]
