"""Revenue and pricing mart: line pricing, sales, pricing and shipping facts,
the product revenue report and the quarantine of lines the facts drop.

Every fact here is one row per (line with an order) x (offer of its part and
supplier). Customer geography is attached at order grain and part and
supplier attributes at offer grain *before* those meet the lines, so the
line-grain data is shuffled twice (to orders, to offers) instead of once per
lookup.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermarts.functions import measures as m
from ordermarts.functions.calendar import Calendar, join_calendar
from ordermarts.operators.surrogate_key import ROW_ID, with_row_id, with_surrogate_key
from ordermarts.plans import enrich
from ordermarts.sources.staging import Staging

#: What pricing needs of a staged line.
PRICED_COLUMNS = ["order_key", "line_number", "part_key", "supplier_key", "quantity", "extended_price", "discount", "tax", "ship_date"]
#: The key that the facts share where lines are numbered once for all of them.
LINE_KEY = "_line_key"
LINE_FACT_ORDER = ["order_key", "line_number", "part_key", "supplier_key", "_gross"]


def orders_with_customer_geo(stg: Staging, customer_geo: DataFrame | None = None) -> DataFrame:
    """Order headers with the customer's geography and segment (left lookup)."""
    geo = customer_geo if customer_geo is not None else enrich.int_customer_geo(stg)
    g = geo.select(F.col("customer_key").alias("_geo_customer"),
                   F.col("nation_key").alias("customer_nation_key"),
                   F.col("nation_name").alias("customer_nation_name"),
                   F.col("region_name").alias("customer_region_name"),
                   F.col("segment_code").alias("customer_segment"))
    o = stg.orders.select("order_key", "customer_key", "order_date", "order_status", "order_priority")
    return o.join(g, o["customer_key"] == g["_geo_customer"], "left").drop("_geo_customer")


def offers_with_attributes(stg: Staging, supplier_dim: DataFrame | None = None) -> DataFrame:
    """The cost catalogue plus the supplier's looked-up geography."""
    cost = enrich.int_product_supplier_cost(stg)
    sd = supplier_dim if supplier_dim is not None else enrich.dim_supplier(stg)
    s = sd.select(F.col("supplier_key").alias("_dim_supplier"),
                  F.col("nation_key").alias("supplier_nation_key"),
                  F.col("nation_name").alias("supplier_nation_name"),
                  F.col("region_name").alias("supplier_region_name"))
    return cost.join(s, cost["supplier_key"] == s["_dim_supplier"], "left").drop("_dim_supplier")


def priced_lines(stg: Staging, customer_geo: DataFrame | None = None,
                 supplier_dim: DataFrame | None = None, lookups: bool = True) -> DataFrame:
    """Lines with an order and an offer, with exact decimal money.

    Internal columns ``_gross``, ``_disc``, ``_net``, ``_tax``, ``_cost`` and
    ``_margin`` are decimals; the facts turn them into doubles. ``_row_id`` tells
    copies of a line apart. Without
    ``lookups`` the customer and supplier geography joins are left out
    (Spark cannot drop an unused left join by itself).
    """
    lines = with_row_id(stg.lineitem.select(*PRICED_COLUMNS))
    if lookups:
        orders = orders_with_customer_geo(stg, customer_geo)
        offers = offers_with_attributes(stg, supplier_dim)
    else:
        orders = stg.orders.select("order_key", "customer_key", "order_date")
        offers = enrich.int_product_supplier_cost(stg)
    return with_money(lines.join(orders, "order_key", "inner")
                      .join(offers, ["part_key", "supplier_key"], "inner"))


def with_money(joined: DataFrame) -> DataFrame:
    """Lines joined with their offers, with the exact decimal columns of ``priced_lines``."""
    return joined.withColumns({
        "_gross": m.gross_revenue(),
        "_disc": m.discount_amount(),
        "_net": m.net_revenue(),
        "_tax": m.tax_amount(),
        "_cost": F.col("supply_cost") * F.col("quantity"),
    }).withColumn("_margin", F.col("_net") - F.col("_cost"))


def numbered_lines(priced: DataFrame) -> DataFrame:
    """Priced lines with ``_line_key`` and what the sales, pricing and shipping facts need,
    but without money, which ``with_money`` adds again."""
    narrow = priced.select(
        *LINE_FACT_ORDER, "customer_key", "order_date", "ship_date", *_GEO, "customer_segment", "part_name",
        "manufacturer", "brand", "part_type", "retail_price", "quantity", "extended_price", "discount", "tax",
        "supply_cost", ROW_ID)
    return with_surrogate_key(narrow, LINE_FACT_ORDER, LINE_KEY).drop("_gross")


def _numbered(priced: DataFrame, key: str, columns: list[str], keyed: bool) -> DataFrame:
    """The priced lines with a key and ``columns`` only, numbered before calendars and
    measures make them several times as wide."""
    if LINE_KEY in priced.columns:
        return priced.withColumnRenamed(LINE_KEY, key)
    ids = [ROW_ID] if ROW_ID in priced.columns else []
    narrow = priced.select(*dict.fromkeys(LINE_FACT_ORDER + columns + ids))
    return with_surrogate_key(narrow, LINE_FACT_ORDER, key, keyed=keyed, copies=True)


def fact_line_pricing_analysis(stg: Staging, priced: DataFrame | None = None) -> DataFrame:
    """Per line with an order and an offer: gross, discount, net, tax, cost,
    margin, margin share of net and net per unit."""
    p = priced if priced is not None else priced_lines(stg, lookups=False)
    return p.select(
        "order_key", "line_number", "part_key", "supplier_key", "customer_key",
        "nation_key", "order_date", "ship_date", "quantity",
        m.dbl("_gross").alias("gross_revenue"),
        m.dbl("_disc").alias("discount_amount"),
        m.dbl("_net").alias("net_revenue"),
        m.dbl("_tax").alias("tax_amount"),
        m.dbl("_cost").alias("supplier_cost"),
        m.dbl("_margin").alias("margin"),
        m.ratio_nonzero("_margin", "_net").alias("margin_pct"),
        m.ratio_nonzero("_net", "quantity").alias("average_selling_point"),
    )


_CAL5 = ("year", "quarter", "month", "month_name", "quarter_name")
_CAL7 = _CAL5 + ("day_type", "season")

_GEO = ["customer_nation_key", "supplier_nation_key", "customer_nation_name",
        "customer_region_name", "supplier_nation_name", "supplier_region_name"]


def fact_order_lines(stg: Staging, calendar: Calendar, priced: DataFrame | None = None, keyed: bool = True) -> DataFrame:
    """Sales fact per priced line with geography, product, order and ship
    calendars, unit economics and a surrogate key."""
    p = _numbered(priced if priced is not None else priced_lines(stg), "order_fact_key",
                  ["customer_key", "order_date", "ship_date", *_GEO, "customer_segment", "part_name", "manufacturer",
                   "brand", "part_type", "quantity", "_net", "_cost", "_margin"], keyed)
    p = join_calendar(p, calendar, "order", "order_date", _CAL5)
    p = join_calendar(p, calendar, "ship", "ship_date", _CAL5)
    return p.select(
        "order_fact_key", "order_key", "line_number", "part_key", "supplier_key", "customer_key",
        "order_date_key", "ship_date_key", *_GEO, "customer_segment", "part_name",
        "manufacturer", "brand", "part_type",
        *[f"order_{c}" for c in _CAL5], *[f"ship_{c}" for c in _CAL5],
        "quantity",
        m.dbl("_gross").alias("gross_revenue"),
        m.dbl("_net").alias("net_revenue"),
        m.dbl("_cost").alias("supplier_cost"),
        m.dbl("_margin").alias("margin"),
        m.ratio("_gross", "quantity").alias("unit_price"),
        m.ratio("_net", "quantity").alias("net_unit_price"),
        m.ratio("_cost", "quantity").alias("unit_cost"),
        m.ratio("_margin", "quantity").alias("margin_per_unit"),
        m.order_size_category().alias("order_size_category"),
    )


def fact_pricing_analysis(stg: Staging, priced: DataFrame | None = None, keyed: bool = True) -> DataFrame:
    """Pricing fact per priced line: discount depth, price against list and
    tax-inclusive revenue, with a surrogate key."""
    p = _numbered(priced if priced is not None else priced_lines(stg), "pricing_fact_key",
                  ["customer_key", "part_name", "manufacturer", "brand", "part_type", "retail_price", "customer_segment",
                   "quantity", "_disc", "_net", "_tax"], keyed)
    unit = F.when(F.col("quantity") > 0, m.dbl("_gross") / m.dbl("quantity"))
    price_to_list = F.when(F.col("retail_price") > 0, F.try_divide(unit, m.dbl("retail_price")))
    return p.select(
        "pricing_fact_key", "order_key", "line_number", "part_key", "customer_key", "part_name", "manufacturer",
        "brand", "part_type", F.col("retail_price").alias("list_price"), "customer_segment",
        "quantity",
        m.dbl("_gross").alias("gross_revenue"),
        m.dbl("_disc").alias("discount_amount"),
        m.dbl("_net").alias("net_revenue"),
        m.dbl("_tax").alias("tax_amount"),
        m.ratio_nonzero("_net", "quantity").alias("average_selling_point"),
        m.ratio("_disc", "_gross").alias("discount_rate"),
        m.ratio("_disc", "quantity").alias("discount_per_unit"),
        m.ratio("_gross", "quantity").alias("unit_price"),
        m.ratio("_net", "quantity").alias("net_unit_price"),
        price_to_list.alias("price_to_list_ratio"),
        m.dbl(F.col("_gross") + F.col("_tax")).alias("gross_revenue_with_tax"),
        m.dbl(F.col("_net") + F.col("_tax")).alias("net_revenue_with_tax"),
        # Exact: the discount is compared with a share of gross in decimals.
        m.ladder([(F.col("_disc") > F.col("_gross") * F.lit(Decimal("0.10")), "High Discount"),
                  (F.col("_disc") > F.col("_gross") * F.lit(Decimal("0.05")), "Medium Discount")],
                 "Low Discount").alias("discount_category"),
        m.ladder([(price_to_list > 1.2, "Premium Pricing"), (price_to_list < 0.8, "Discount Pricing")],
                 "Standard Pricing").alias("pricing_strategy"),
    )


def fact_shipping_analysis(stg: Staging, calendar: Calendar, priced: DataFrame | None = None, keyed: bool = True) -> DataFrame:
    """Shipping fact per priced line: trade lane, season crossing, shipment
    size and profitability, with a surrogate key."""
    p = _numbered(priced if priced is not None else priced_lines(stg), "shipping_fact_key",
                  ["customer_key", "order_date", "ship_date", *_GEO, "quantity", "_net", "_margin"], keyed)
    p = join_calendar(p, calendar, "order", "order_date", _CAL7)
    p = join_calendar(p, calendar, "ship", "ship_date", _CAL7)
    cn, sn = F.col("customer_nation_name"), F.col("supplier_nation_name")
    cr, sr = F.col("customer_region_name"), F.col("supplier_region_name")
    return p.select(
        "shipping_fact_key", "order_key", "line_number", "supplier_key", "customer_key", "order_date_key",
        "ship_date_key", *_GEO,
        *[f"order_{c}" for c in _CAL7], *[f"ship_{c}" for c in _CAL7],
        "quantity",
        m.dbl("_gross").alias("gross_revenue"),
        m.dbl("_net").alias("net_revenue"),
        m.dbl("_margin").alias("margin"),
        m.flag(cn != sn).alias("is_international_shipment"),
        m.flag(cr != sr).alias("is_interregional_shipment"),
        m.ladder([(cn == sn, "Domestic"), (cr == sr, "Intra-Regional")], "Inter-Regional").alias("shipment_type"),
        m.flag(F.col("ship_year").isin(1995, 1996)).alias("is_target_period"),
        m.ladder([(F.col("order_season") == F.col("ship_season"), "Same Season")],
                 "Cross Season").alias("order_to_ship_season"),
        m.above("quantity", [(100, "Large Shipment"), (50, "Medium Shipment")],
                "Small Shipment").alias("shipment_size_category"),
        m.ladder([(F.col("_margin") > 0, "Profitable")], "Loss Making").alias("profitability_flag"),
    )


def revenue_by_product(order_lines_fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest net revenue.

    Groups by name as stored (parts sharing a name form one group). Net and
    margin doubles hold exact decimals of scale 4, so they are summed as
    decimals and the totals are exact.
    """
    net = F.col("net_revenue").cast("decimal(18,4)")
    margin = F.col("margin").cast("decimal(18,4)")
    g = order_lines_fact.groupBy("part_name").agg(
        F.sum(net).cast("double").alias("total_revenue"),
        m.mean_of_decimal(margin).alias("avg_margin"),
        F.countDistinct("customer_key").alias("unique_customers"))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("part_name").asc_nulls_last()]
    top = g.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "part_name", "total_revenue", "avg_margin", "unique_customers")


def revenue_by_product_lines(stg: Staging) -> DataFrame:
    """The narrow input of the product report: name, customer, net and margin
    of every priced line, without the sales fact's other lookups."""
    p = priced_lines(stg, lookups=False)
    return p.select("part_name", "customer_key", m.dbl("_net").alias("net_revenue"),
                    m.dbl("_margin").alias("margin"))


def with_match_flags(stg: Staging, lines: DataFrame) -> DataFrame:
    """Flag each line: ``_has_order`` and ``_has_offer`` (a catalogue offer of
    its part and supplier exists). Both lookups are de-duplicated key sets,
    so every line keeps exactly one row however many offers match."""
    orders = stg.orders.select(F.col("order_key").alias("_order")).distinct().withColumn("_has_order", F.lit(True))
    offers = (enrich.int_product_supplier_cost(stg)
              .select(F.col("part_key").alias("_part"), F.col("supplier_key").alias("_supplier"))
              .distinct().withColumn("_has_offer", F.lit(True)))
    x = (lines.join(orders, lines["order_key"] == orders["_order"], "left")
         .join(offers, (lines["part_key"] == offers["_part"]) & (lines["supplier_key"] == offers["_supplier"]), "left"))
    return x.drop("_order", "_part", "_supplier").withColumns({
        "_has_order": F.coalesce("_has_order", F.lit(False)),
        "_has_offer": F.coalesce("_has_offer", F.lit(False))})


def with_order_and_offer(stg: Staging, lines: DataFrame) -> DataFrame:
    """Each line with each of its orders and offers, as pricing needs them, in one pass.

    ``_ready`` tells whether both were found. A line without one of them comes exactly
    once, however many matches the other has.
    """
    def numbered(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)))

    orders = numbered(stg.orders.select("order_key", "customer_key", "order_date"), ["order_key"], "_order")
    offers = numbered(enrich.int_product_supplier_cost(stg).select("part_key", "supplier_key", "nation_key", "supply_cost"),
                      ["part_key", "supplier_key"], "_offer")
    found = lines.join(orders, "order_key", "left").join(offers, ["part_key", "supplier_key"], "left")
    ready = F.col("_order").isNotNull() & F.col("_offer").isNotNull()
    return (found.withColumn("_ready", ready)
            .where(F.col("_ready") | (F.coalesce("_order", "_offer", F.lit(1)) == 1)).drop("_order", "_offer"))


def orphan_line_quarantine(stg: Staging, lines: DataFrame) -> DataFrame:
    """Lines the revenue facts drop, with the reason.

    ``lines`` are staged lines that keep ``loaded_at``. The reason is
    ``missing_order`` when the order does not exist (even if the offer is
    missing too), else ``missing_offer`` when no catalogue offer matches the
    part and supplier (offer, part or supplier missing).
    """
    x = with_match_flags(stg, lines)
    reason = (F.when(~F.col("_has_order"), "missing_order")
              .when(~F.col("_has_offer"), "missing_offer"))
    return (x.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("order_key", "line_number", "part_key", "supplier_key", "extended_price",
                    "loaded_at", "reason"))
