"""Customer analytics mart: order fact, customer summary, lifetime value,
lifecycle, RFM scores and the top-customer report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermarts.functions import measures as m
from ordermarts.functions.calendar import Calendar, join_calendar
from ordermarts.operators.surrogate_key import with_surrogate_key
from ordermarts.plans import rollups as r
from ordermarts.sources.staging import Staging

def _customer_geo_lookup(customer_geo: DataFrame) -> DataFrame:
    return customer_geo.select(
        F.col("customer_key").alias("_geo_customer"), "nation_key", "region_key",
        "customer_name", "customer_address", "customer_phone", "account_balance",
        F.col("segment_code").alias("customer_segment"),
        F.col("nation_name").alias("customer_nation"), F.col("region_name").alias("customer_region"))


def _with_customer_geo(df: DataFrame, customer_geo: DataFrame) -> DataFrame:
    g = _customer_geo_lookup(customer_geo)
    return df.join(g, df["customer_key"] == g["_geo_customer"], "left").drop("_geo_customer")


_CAL_ORDER = ("year", "quarter", "month", "month_name", "quarter_name", "day_type", "season")
_CAL_SHIP = ("year", "quarter", "month", "month_name", "quarter_name", "day_type", "season")


def fact_customer_orders(stg: Staging, customer_geo: DataFrame, calendar: Calendar = Calendar(), keyed: bool = True) -> DataFrame:
    """One row per order: customer geography, order and first-ship calendars,
    line rollup, ratios, five class ladders, three flags and a surrogate key."""
    headers = stg.orders.select("order_key", "customer_key", "order_date", "order_status",
                                "order_priority", "clerk", "ship_priority")
    # Orders are numbered while still narrow header rows, before any lookup.
    headers = with_surrogate_key(headers, ["order_key"], "customer_order_fact_key", keyed=keyed)
    o = r.orders_with_line_aggregates(headers, stg.lineitem)
    o = o.withColumns(r.order_rollup_measures())
    o = _with_customer_geo(o, customer_geo)
    o = join_calendar(o, calendar, "order", "order_date", _CAL_ORDER)
    o = join_calendar(o, calendar, "ship", "earliest_ship_date", _CAL_SHIP)
    return o.select(
        "customer_order_fact_key", "order_key", "customer_key", "order_date_key", "ship_date_key", "nation_key",
        "region_key", "customer_name", "customer_address", "customer_phone", "account_balance",
        "customer_segment", "customer_nation", "customer_region", "order_status",
        "order_priority", "clerk", "ship_priority",
        *[f"order_{c}" for c in _CAL_ORDER], *[f"ship_{c}" for c in _CAL_SHIP],
        "line_item_count", *r.money_columns(), "avg_line_quantity", "avg_line_revenue",
        "unique_products", "unique_suppliers", "returned_lines", "filled_lines",
        "order_discount_rate",
        m.ratio("_qty", "line_item_count").alias("avg_quantity_per_line"),
        m.ratio("_gross", "line_item_count").alias("avg_revenue_per_line"),
        "return_rate", "fill_rate", "volume_category", "value_category", "order_complexity",
        m.above("unique_products", [(1, "Multi-Product")], "Single Product").alias("product_diversity"),
        m.above("unique_suppliers", [(1, "Multi-Supplier")], "Single Supplier").alias("supplier_diversity"),
        "is_large_volume_order",
        m.flag(F.col("return_rate") > 0.1).alias("has_high_returns"),
        m.flag(F.col("fill_rate") < 0.8).alias("has_low_fill_rate"),
    )


VOLUME_TIER = [(1000, "High Volume"), (500, "Medium Volume"), (100, "Low Volume")]
PORTFOLIO_TIER = [(20, "Diverse Portfolio"), (10, "Varied Portfolio"), (5, "Moderate Portfolio")]


def fact_customer_summary(stg: Staging, customer_geo: DataFrame, calendar: Calendar = Calendar(), keyed: bool = True) -> DataFrame:
    """One row per ordering customer: geography, first/last order calendars,
    lifetime totals, ratios, four tiers, five flags and a surrogate key."""
    c = with_surrogate_key(r.customer_aggregates(stg), ["customer_key"], "customer_summary_fact_key",
                           keyed=keyed)
    c = _with_customer_geo(c, customer_geo)
    c = join_calendar(c, calendar, "first_order", "first_order_date", ())
    c = join_calendar(c, calendar, "last_order", "last_order_date", ())
    customer_return_rate = m.ratio("total_returned_lines", "total_line_items")
    customer_fill_rate = m.ratio("total_filled_lines", "total_line_items")
    return c.select(
        "customer_summary_fact_key", "customer_key", "nation_key", "region_key",
        "first_order_date_key", "last_order_date_key",
        "customer_name", "customer_address", "customer_phone", "account_balance",
        "customer_segment", "customer_nation", "customer_region", "total_orders",
        "total_line_items",
        m.dbl("_qty").alias("total_quantity_ordered"),
        m.dbl("_gross").alias("total_gross_revenue"),
        m.dbl("_disc").alias("total_discount_amount"),
        m.dbl("_net").alias("total_net_revenue"),
        m.dbl("_tax").alias("total_tax_amount"),
        "unique_products_ordered", "unique_suppliers_used", "total_returned_lines",
        "total_filled_lines", "first_order_date", "last_order_date", "avg_quantity_per_line",
        "avg_revenue_per_line", "years_active", "months_active",
        m.ratio("_gross", "total_orders").alias("avg_order_value"),
        m.ratio("_qty", "total_orders").alias("avg_order_quantity"),
        m.ratio("_qty", "total_line_items").alias("avg_quantity_per_line_item"),
        m.ratio("_gross", "total_line_items").alias("avg_revenue_per_line_item"),
        m.ratio("_disc", "_gross").alias("customer_discount_rate"),
        customer_return_rate.alias("customer_return_rate"),
        customer_fill_rate.alias("customer_fill_rate"),
        m.ratio("total_orders", "years_active").alias("orders_per_year"),
        m.ratio("_gross", "years_active").alias("revenue_per_year"),
        m.above("_gross", r.CUSTOMER_TIER, r.CUSTOMER_TIER_DEFAULT).alias("customer_tier"),
        m.above("_qty", VOLUME_TIER, "Minimal Volume").alias("volume_tier"),
        m.above("total_orders", r.CUSTOMER_FREQUENCY, r.CUSTOMER_FREQUENCY_DEFAULT).alias("frequency_tier"),
        m.above("unique_products_ordered", PORTFOLIO_TIER, "Limited Portfolio").alias("portfolio_tier"),
        m.flag(F.col("_qty") > 300).alias("is_large_volume_customer"),
        m.flag(F.col("_gross") > 100000).alias("is_high_value_customer"),
        m.flag(customer_return_rate > 0.1).alias("has_high_return_rate"),
        m.flag(customer_fill_rate < 0.8).alias("has_low_fill_rate"),
        m.flag(F.col("years_active") > 2).alias("is_long_term_customer"),
    )


# ---------------------------------------------------------------------------
# Lifetime value
# ---------------------------------------------------------------------------

CLV_TIER = [(10000, "Bronze"), (50000, "Silver"), (100000, "Gold")]
CLV_VALUE = [(5000, "Low Value"), (20000, "Medium Value"), (50000, "High Value")]


def customer_lifetime_value(order_values: DataFrame, history_years: float = 2.0,
                            projected_years: float = 2.0, profit_rate: float = 0.2) -> DataFrame:
    """Simple lifetime value per customer over a fixed observed history.

    ``order_values`` has one row per order with ``customer_key``, ``order_key``
    and the exact decimal net total ``_net`` (or a double
    ``total_net_revenue``). NULL customer keys form one group. Flags compare
    directly, so a NULL input leaves the flag NULL.
    """
    net = F.col("_net") if "_net" in order_values.columns else F.col("total_net_revenue")
    c = order_values.groupBy("customer_key").agg(
        F.sum(net).cast("double").alias("total_revenue"),
        F.count("order_key").alias("total_orders"))
    aov = F.try_divide(F.col("total_revenue"), F.col("total_orders").cast("double"))
    c = c.withColumns({
        "avg_order_value": aov,
        "orders_per_year": F.col("total_orders") / F.lit(history_years),
    })
    c = c.withColumn("simple_clv", F.col("avg_order_value") * F.col("orders_per_year") * F.lit(projected_years))
    return c.select(
        "customer_key", "total_revenue", "total_orders", "avg_order_value", "orders_per_year",
        "simple_clv",
        m.below("total_revenue", CLV_TIER, "Platinum").alias("customer_tier"),
        m.below("simple_clv", CLV_VALUE, "Premium Value").alias("value_category"),
        (F.col("total_revenue") > 50000).alias("is_high_value"),
        (F.col("total_orders") > 5).alias("is_frequent"),
        (F.col("avg_order_value") > 1000).alias("is_high_aov"),
        (F.col("total_revenue") * F.lit(profit_rate)).alias("estimated_profit"),
        F.lit(profit_rate * 100.0).alias("profit_margin_pct"),
        aov.alias("revenue_per_order"),
        (F.col("total_revenue") / F.lit(history_years)).alias("revenue_per_year"),
    )


def top_customers_by_clv(clv: DataFrame, n: int = 10, tier: str = "Platinum") -> DataFrame:
    """The ``n`` customers of one tier with the highest simple lifetime value."""
    order = [F.col("simple_clv").desc_nulls_last(), F.col("customer_key").asc_nulls_last()]
    top = clv.filter(F.col("customer_tier") == tier).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_key", "simple_clv", "customer_tier", "value_category", "total_revenue",
        "total_orders")


# ---------------------------------------------------------------------------
# Lifecycle and RFM
# ---------------------------------------------------------------------------

def as_of_date(stg: Staging, as_of: str | None = None):
    """``as_of`` as a date literal; by default the latest order date (one
    scalar, computed by a global aggregate)."""
    if as_of is None:
        return F.lit(stg.orders.agg(F.max("order_date")).first()[0])
    return F.to_date(F.lit(as_of))


def customer_lifecycle(stg: Staging, as_of: str | None = None) -> DataFrame:
    """Lifespan, order gaps, yearly rates, four classes and activity flags
    relative to ``as_of`` (default: the latest order date)."""
    c = r.customer_aggregates(stg)
    lifespan = m.days_between("first_order_date", "last_order_date")
    c = c.withColumns({
        "customer_lifespan_days": lifespan,
        "days_since_last_order": m.days_between("last_order_date", as_of_date(stg, as_of)),
        "_years": lifespan.cast("double") / F.lit(365.25),
    })
    return c.select(
        "customer_key", "total_orders", m.dbl("_net").alias("total_net_revenue"),
        "first_order_date", "last_order_date", "customer_lifespan_days",
        m.ratio("customer_lifespan_days", F.col("total_orders") - 1).alias("avg_days_between_orders"),
        m.ratio("total_line_items", "total_orders").alias("avg_line_items_per_order"),
        m.ratio("_qty", "total_orders").alias("avg_quantity_per_order"),
        m.ratio("_net", "total_orders").alias("avg_order_value"),
        m.ratio("total_orders", "_years").alias("orders_per_year"),
        m.ratio("_net", "_years").alias("revenue_per_year"),
        "days_since_last_order",
        m.ladder([(F.col("_qty") > 1000, "Large Volume"), (F.col("_qty") >= 100, "Medium Volume")],
                 "Small Volume").alias("volume_category"),
        m.ladder([(F.col("_net") > 50000, "High Value"), (F.col("_net") >= 10000, "Medium Value")],
                 "Low Value").alias("value_category"),
        m.ladder([(F.col("total_orders") > 10, "High Frequency"),
                  (F.col("total_orders") >= 3, "Medium Frequency")], "Low Frequency").alias("frequency_category"),
        m.ladder([(F.col("customer_lifespan_days") > 365, "Long Term"),
                  (F.col("customer_lifespan_days") >= 90, "Medium Term")], "Short Term").alias("loyalty_category"),
        m.flag(F.col("days_since_last_order") <= 90).alias("is_active_customer"),
        m.flag(F.col("days_since_last_order") > 180).alias("is_at_risk_customer"),
        m.flag(F.col("days_since_last_order") > 365).alias("is_churned_customer"),
        m.flag(F.col("customer_lifespan_days") > 365).alias("is_loyal_customer"),
        m.flag(F.col("total_orders") > 10).alias("is_frequent_customer"),
        m.flag(F.col("_net") > 50000).alias("is_high_value_customer"),
    )


def rfm_segment(r_score: F.Column, f_score: F.Column, m_score: F.Column) -> F.Column:
    """Segment from the three quintile scores only."""
    return (F.when((r_score >= 4) & (f_score >= 4) & (m_score >= 4), "Champions")
            .when((r_score >= 3) & (f_score >= 3), "Loyal Customers")
            .when((r_score >= 4) & (f_score <= 2), "New Customers")
            .when((r_score <= 2) & (f_score >= 3), "At Risk")
            .when((r_score <= 2) & (f_score <= 2), "Lost Customers")
            .otherwise("Needs Attention"))


def customer_rfm(stg: Staging, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary quintile scores per ordering customer.

    Scores follow ``ntile(5)``: N customers split into five ordered groups of
    sizes differing by at most one, larger groups first. The ranks come from
    the gap-free numbering operator (range-partitioned, not a single-task
    window), and the score is derived from rank and N arithmetically.
    """
    orders = stg.orders.filter(F.col("customer_key").isNotNull())
    net = r.priced(stg.lineitem).groupBy("order_key").agg(F.sum("_net").alias("_order_net"))
    per_order = orders.select("order_key", "customer_key", "order_date").join(net, "order_key", "left")
    c = per_order.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"),
        F.countDistinct("order_key").alias("frequency"),
        F.coalesce(F.sum("_order_net"), F.lit(0)).cast("double").alias("monetary_value"))
    c = c.withColumn("recency_days", m.days_between("_last", as_of_date(stg, as_of))).drop("_last")
    # N, the number of scored customers: one scalar from a global count.
    n = c.count()

    def score(df: DataFrame, order_by: list, name: str) -> DataFrame:
        ranked = with_surrogate_key(df, order_by, f"_{name}_rank", first=False)
        return ranked

    c = score(c, [F.col("recency_days").desc_nulls_last(), F.col("customer_key")], "r")
    c = score(c, [F.col("frequency"), F.col("customer_key")], "f")
    c = score(c, [F.col("monetary_value"), F.col("customer_key")], "m")
    c = c.withColumn("_n", F.lit(n))
    c = c.withColumns({
        "recency_score": ntile_from_rank("_r_rank", "_n", 5),
        "frequency_score": ntile_from_rank("_f_rank", "_n", 5),
        "monetary_score": ntile_from_rank("_m_rank", "_n", 5),
    })
    rs, fs, ms = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return c.select(
        "customer_key", "recency_days", "frequency", "monetary_value", "recency_score",
        "frequency_score", "monetary_score",
        (rs * 100 + fs * 10 + ms).cast("int").alias("rfm_score"),
        rfm_segment(rs, fs, ms).alias("segment"),
        ((rs + fs + ms).cast("double") / F.lit(3.0)).alias("health_score"),
    )


def ntile_from_rank(rank: str, n: str, buckets: int) -> F.Column:
    """ntile(buckets) of a 1-based rank among n rows, as SQL defines it.

    The first ``n % buckets`` groups hold ``n // buckets + 1`` rows, the rest
    ``n // buckets``.
    """
    rk, total = F.col(rank) - 1, F.col(n)
    size = F.floor(total / buckets)
    extra = total % buckets
    big = (size + 1) * extra
    in_big = rk < big
    bucket = F.when(in_big, F.floor(rk / (size + 1))).otherwise(
        extra + F.floor((rk - big) / F.greatest(size, F.lit(1))))
    return (bucket + 1).cast("int")
