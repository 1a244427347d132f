"""Runnable jobs: one function per published query, each ``(spark, base_dir)``.

``base_dir`` is the folder holding the eight source tables as Parquet
(``regions``, ``nations``, ``customers``, ``suppliers``, ``parts``,
``partsupp``, ``order_headers``, ``order_lines``). Each job returns a lazy
DataFrame, except the ones whose purpose is to write tables (the refresh
and layer builds, publishing, quarantine), which write first and then
return their report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermarts.functions.calendar import Calendar, dim_date as build_dim_date
from ordermarts.operators import quality
from ordermarts.operators.surrogate_key import with_row_id, with_surrogate_key
from ordermarts.plans import customer, enrich, fulfillment, revenue, rollups, sketches, supplier
from ordermarts.plans import churn, reconciliation, refresh, repair, trends
from ordermarts.plans.declared_checks import SOURCE_CHECKS
from ordermarts.plans.models import LAYERS
from ordermarts.plans.publish import describe_published, publish_table
from ordermarts.plans.refresh import build_layer, daily_refresh as run_daily_refresh
from ordermarts.sources.reader import load_sources, read_source
from ordermarts.sources.staging import lines_with_load_time, load_staging, stage


# --- staging -----------------------------------------------------------------

def _stg(model: str, source: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return stage(read_source(spark, base_dir, source), model)
    job.__name__ = model
    job.__doc__ = f"Staged copy of ``{source}`` with conformed column names."
    return job


stg_customers = _stg("stg_customers", "customers")
stg_orders = _stg("stg_orders", "order_headers")
stg_lineitem = _stg("stg_lineitem", "order_lines")
stg_part = _stg("stg_part", "parts")
stg_partsupp = _stg("stg_partsupp", "partsupp")
stg_supplier = _stg("stg_supplier", "suppliers")
stg_nation = _stg("stg_nation", "nations")
stg_region = _stg("stg_region", "regions")


# --- intermediate and dimensions --------------------------------------------

def int_customer_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.int_customer_geo(load_staging(spark, base_dir))


def int_lineitem_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.int_lineitem_orders(load_staging(spark, base_dir))


def int_product_supplier_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.int_product_supplier_cost(load_staging(spark, base_dir))


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.dim_customers(enrich.int_customer_geo(load_staging(spark, base_dir)))


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.dim_product(load_staging(spark, base_dir))


def dim_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.dim_supplier(load_staging(spark, base_dir))


def dim_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.dim_geo(load_staging(spark, base_dir))


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar; it does not depend on the sources."""
    return build_dim_date(spark)


def line_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free numbering 1..N of every order line in natural-key order."""
    li = load_staging(spark, base_dir).lineitem.select(
        "order_key", "line_number", "part_key", "supplier_key", "extended_price")
    # Re-sent loads repeat whole lines; their ids let several tasks number them.
    return with_surrogate_key(with_row_id(li), ["order_key", "line_number", "part_key", "supplier_key",
                                                "extended_price"], "line_key")


# --- revenue mart --------------------------------------------------------------

def fact_line_pricing_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.fact_line_pricing_analysis(load_staging(spark, base_dir))


def fact_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.fact_order_lines(load_staging(spark, base_dir), Calendar())


def fact_pricing_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.fact_pricing_analysis(load_staging(spark, base_dir))


def fact_shipping_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.fact_shipping_analysis(load_staging(spark, base_dir), Calendar())


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten product names by net revenue over the sales fact's lines."""
    return revenue.revenue_by_product(revenue.revenue_by_product_lines(load_staging(spark, base_dir)))


def orphan_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lines the revenue facts drop to QUARANTINE.orphan_line_quarantine."""
    sources = load_sources(spark, base_dir)
    stg = load_staging(spark, base_dir)
    q = revenue.orphan_line_quarantine(stg, lines_with_load_time(sources["order_lines"]))
    publish_table(spark, q, "orphan_line_quarantine", "quarantine",
                  table_comment="Order lines without an order or a supply offer, with the reason.")
    return spark.table("QUARANTINE.orphan_line_quarantine")


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciliation.revenue_reconciliation(spark, load_staging(spark, base_dir))


# --- customer mart -------------------------------------------------------------

def order_line_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.order_line_rollup(load_staging(spark, base_dir))


def customer_order_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.customer_order_rollup(load_staging(spark, base_dir))


def fact_customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = load_staging(spark, base_dir)
    return customer.fact_customer_orders(stg, enrich.int_customer_geo(stg), Calendar())


def fact_customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = load_staging(spark, base_dir)
    return customer.fact_customer_summary(stg, enrich.int_customer_geo(stg), Calendar())


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer.customer_lifetime_value(rollups.order_net_values(load_staging(spark, base_dir)))


def top_customers_by_clv(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer.top_customers_by_clv(customer_lifetime_value(spark, base_dir))


def customer_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer.customer_lifecycle(load_staging(spark, base_dir))


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer.customer_rfm(load_staging(spark, base_dir))


# --- supplier mart -------------------------------------------------------------

def supplier_line_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    return supplier.supplier_line_margins(load_staging(spark, base_dir))


def supplier_sales_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.supplier_sales_inventory(load_staging(spark, base_dir))


def supplier_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = load_staging(spark, base_dir)
    return supplier.supplier_dashboard(stg, rollups.supplier_sales_inventory(stg))


def fact_supplier_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = load_staging(spark, base_dir)
    return supplier.fact_supplier_performance(stg, enrich.dim_supplier(stg), Calendar())


def fact_supplier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = load_staging(spark, base_dir)
    return supplier.fact_supplier_summary(stg, enrich.dim_supplier(stg), Calendar())


# --- order mart ----------------------------------------------------------------

def line_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.line_lead_times(load_staging(spark, base_dir))


def order_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollups.order_lead_times(load_staging(spark, base_dir))


def fact_order_fulfillment(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = load_staging(spark, base_dir)
    return fulfillment.fact_order_fulfillment(stg, enrich.int_customer_geo(stg),
                                              enrich.dim_supplier(stg), Calendar())


def fact_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    stg = load_staging(spark, base_dir)
    return fulfillment.fact_order_summary(stg, enrich.int_customer_geo(stg), Calendar())


def fulfillment_by_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return fulfillment.fulfillment_by_volume(load_staging(spark, base_dir))


# --- data quality ----------------------------------------------------------------

def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders without a customer key."""
    return quality.check_not_null(read_source(spark, base_dir, "order_headers"), "o_custkey")


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parts offered more than once in the supply catalogue."""
    return quality.check_unique(read_source(spark, base_dir, "partsupp"), "ps_partkey")


def check_unique_combination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (order, line number) pairs: the declared grain of the lines."""
    return quality.check_unique_combination(read_source(spark, base_dir, "order_lines"),
                                            ["l_orderkey", "l_linenumber"])


RELATIONSHIPS = [
    ("order_lines", "l_orderkey", "order_headers", "o_orderkey"),
    ("order_lines", "l_partkey", "parts", "p_partkey"),
    ("order_lines", "l_suppkey", "suppliers", "s_suppkey"),
    ("order_headers", "o_custkey", "customers", "c_custkey"),
    ("partsupp", "ps_partkey", "parts", "p_partkey"),
    ("partsupp", "ps_suppkey", "suppliers", "s_suppkey"),
    ("customers", "c_nationkey", "nations", "n_nationkey"),
    ("suppliers", "s_nationkey", "nations", "n_nationkey"),
    ("nations", "n_regionkey", "regions", "r_regionkey"),
]


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign keys of the sources without a parent row, per relationship and value."""
    src = load_sources(spark, base_dir)
    frames = []
    for child, ccol, parent, pcol in RELATIONSHIPS:
        orphans = quality.check_relationship(src[child], ccol, src[parent], pcol)
        frames.append(orphans.select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"),
            F.col("orphan_value").cast("long").alias("orphan_value"),
            F.col("child_rows").cast("long").alias("child_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_accepted_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order net revenue must be at least zero."""
    rollup = rollups.order_line_rollup(load_staging(spark, base_dir))
    return quality.check_accepted_range(rollup, "order_line_rollup", "total_net_revenue", 0.0, None)


def check_freshness(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Age of the newest loaded row of each timestamped source.

    ``as_of`` defaults to the current time.
    """
    src = load_sources(spark, base_dir)
    when = as_of or spark.range(1).select(F.current_timestamp().cast("string")).first()[0]
    return quality.check_freshness({"order_headers": src["order_headers"],
                                    "order_lines": src["order_lines"]}, when)


def source_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 26 declared checks on the raw sources."""
    v = quality.run_checks(load_sources(spark, base_dir), SOURCE_CHECKS, spark)
    return v.select("table_name", "check_name", F.col("column_names").alias("column_name"),
                    "failures", "status")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 124 declared checks over the sources and every built table."""
    return refresh.quality_report(spark, base_dir)


# --- publishing and refresh --------------------------------------------------------

DIM_CUSTOMER_DESCRIPTIONS = {
    "customer_key": "Customer identifier (c_custkey).",
    "customer_name": "Customer name as delivered.",
    "customer_address": "Customer address as delivered.",
    "customer_phone": "Customer phone number as delivered.",
    "account_balance": "Customer account balance.",
    "market_segment": "Market segment, lower-cased.",
    "nation_key": "Nation of the customer; NULL when the nation is unknown.",
    "nation_name": "Name of the customer's nation.",
    "region_key": "Region of the customer's nation.",
    "region_name": "Name of the customer's region.",
}


def publish_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the customer dimension into DIMENSIONS and describe it."""
    dim = dim_customers(spark, base_dir)
    p = publish_table(spark, dim, "dim_customers", "dimensions",
                      table_comment="Customer dimension with geography and market segment.",
                      column_comments=DIM_CUSTOMER_DESCRIPTIONS)
    return describe_published(spark, p.schema, p.table, p.row_count)


def daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_daily_refresh(spark, base_dir)


def publish_described_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish all tables with written descriptions and return these as a catalog."""
    return refresh.publish_described_tables(spark, base_dir)


def repair_sources_and_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set defective source rows aside, rebuild all tables from the rest and report the rows set aside."""
    return repair.repair_and_refresh(spark, load_sources(spark, base_dir))[0]


def build_staging_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_layer(spark, base_dir, LAYERS[0][1])


def build_intermediate_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_layer(spark, base_dir, LAYERS[1][1])


def build_dimension_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_layer(spark, base_dir, LAYERS[2][1])


def build_revenue_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_layer(spark, base_dir, ["fact_line_pricing_analysis", "fact_order_lines",
                                         "fact_pricing_analysis", "fact_shipping_analysis"])


def build_customer_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_layer(spark, base_dir, ["fact_customer_orders", "fact_customer_summary",
                                         "customer_lifetime_value"])


def build_supplier_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_layer(spark, base_dir, ["fact_supplier_performance", "fact_supplier_summary"])


def build_order_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_layer(spark, base_dir, ["fact_order_fulfillment", "fact_order_summary"])


# --- trends and comparisons -------------------------------------------------------

def monthly_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.monthly_revenue_trend(load_staging(spark, base_dir))


def supplier_delivery_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.supplier_delivery_scorecard(load_staging(spark, base_dir).lineitem)


def sourcing_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.sourcing_savings(load_staging(spark, base_dir))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.customer_cohort_retention(load_staging(spark, base_dir))


def customer_acquisition_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.customer_acquisition_roi(load_staging(spark, base_dir), read_source(spark, base_dir, "acquisition_spend"))


def revenue_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.revenue_change_drivers(load_staging(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.products_bought_together(load_staging(spark, base_dir))


# --- sketches ----------------------------------------------------------------------

def approx_unique_customers_per_part(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_unique_customers_per_part(load_staging(spark, base_dir))


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_order_value_quantiles(load_staging(spark, base_dir))


def approx_top_parts_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_top_parts_by_revenue(load_staging(spark, base_dir))


# --- learned customer models -----------------------------------------------------------

def churn_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a customer ordering by 1997-08-02 does not order in the next year."""
    return churn.churn_probability(load_staging(spark, base_dir))


def predicted_clv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-year forward value per customer as of the latest order date."""
    return churn.predicted_clv(load_staging(spark, base_dir))
