"""Staging layer: one renamed copy per source.

Rows pass through unchanged: no cast, filter, trim or de-duplication, so every
repeat and orphan in the landing zone is still visible to the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermarts.sources.reader import read_source

# Source column -> conformed name, in staged column order, per staging table.
STAGING_RENAMES: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "stg_customers": ("customers", [
        ("c_custkey", "customer_key"), ("c_name", "customer_name"),
        ("c_address", "customer_address"), ("c_nationkey", "nation_key"),
        ("c_phone", "customer_phone"), ("c_acctbal", "account_balance"),
        ("c_mktsegment", "market_segment"), ("c_comment", "customer_comment"),
    ]),
    "stg_orders": ("order_headers", [
        ("o_orderkey", "order_key"), ("o_custkey", "customer_key"),
        ("o_orderstatus", "order_status"), ("o_totalprice", "total_price"),
        ("o_orderdate", "order_date"), ("o_orderpriority", "order_priority"),
        ("o_clerk", "clerk"), ("o_shippriority", "ship_priority"),
        ("o_comment", "order_comment"),
    ]),
    "stg_lineitem": ("order_lines", [
        ("l_orderkey", "order_key"), ("l_partkey", "part_key"),
        ("l_suppkey", "supplier_key"), ("l_linenumber", "line_number"),
        ("l_quantity", "quantity"), ("l_extendedprice", "extended_price"),
        ("l_discount", "discount"), ("l_tax", "tax"),
        ("l_returnflag", "return_flag"), ("l_linestatus", "line_status"),
        ("l_shipdate", "ship_date"), ("l_commitdate", "commit_date"),
        ("l_receiptdate", "receipt_date"), ("l_shipinstruct", "ship_instruct"),
        ("l_shipmode", "ship_mode"), ("l_comment", "line_comment"),
    ]),
    "stg_part": ("parts", [
        ("p_partkey", "part_key"), ("p_name", "part_name"),
        ("p_mfgr", "manufacturer"), ("p_brand", "brand"), ("p_type", "part_type"),
        ("p_size", "part_size"), ("p_container", "container"),
        ("p_retailprice", "retail_price"), ("p_comment", "part_comment"),
    ]),
    "stg_partsupp": ("partsupp", [
        ("ps_partkey", "part_key"), ("ps_suppkey", "supplier_key"),
        ("ps_availqty", "available_quantity"), ("ps_supplycost", "supply_cost"),
        ("ps_comment", "partsupp_comment"),
    ]),
    "stg_supplier": ("suppliers", [
        ("s_suppkey", "supplier_key"), ("s_name", "supplier_name"),
        ("s_address", "supplier_address"), ("s_nationkey", "nation_key"),
        ("s_phone", "supplier_phone"), ("s_acctbal", "account_balance"),
        ("s_comment", "supplier_comment"),
    ]),
    "stg_nation": ("nations", [
        ("n_nationkey", "nation_key"), ("n_name", "nation_name"),
        ("n_regionkey", "region_key"), ("n_comment", "nation_comment"),
    ]),
    "stg_region": ("regions", [
        ("r_regionkey", "region_key"), ("r_name", "region_name"),
        ("r_comment", "region_comment"),
    ]),
}

STAGING_TABLES = tuple(STAGING_RENAMES)


def stage(source: DataFrame, model: str) -> DataFrame:
    """Rename one source's columns to the conformed names of ``model``."""
    _, renames = STAGING_RENAMES[model]
    return source.select([F.col(src).alias(dst) for src, dst in renames])


_FIELDS = {
    "customers": "stg_customers", "orders": "stg_orders", "lineitem": "stg_lineitem",
    "part": "stg_part", "partsupp": "stg_partsupp", "supplier": "stg_supplier",
    "nation": "stg_nation", "region": "stg_region",
}


class Staging:
    """The eight staged tables.

    Each table is given as a DataFrame or as a function that makes one; a
    function runs on first use only, so a job plans just the sources it reads.
    """

    def __init__(self, **tables):
        unknown = set(tables) - set(_FIELDS)
        if unknown or set(tables) != set(_FIELDS):
            raise TypeError(f"Staging needs exactly {sorted(_FIELDS)}; got {sorted(tables)}")
        self._tables = dict(tables)

    def _get(self, field: str) -> DataFrame:
        value = self._tables[field]
        if callable(value):
            value = value()
            self._tables[field] = value
        return value

    customers = property(lambda self: self._get("customers"))
    orders = property(lambda self: self._get("orders"))
    lineitem = property(lambda self: self._get("lineitem"))
    part = property(lambda self: self._get("part"))
    partsupp = property(lambda self: self._get("partsupp"))
    supplier = property(lambda self: self._get("supplier"))
    nation = property(lambda self: self._get("nation"))
    region = property(lambda self: self._get("region"))

    def by_model(self) -> dict[str, DataFrame]:
        return {model: self._get(field) for field, model in _FIELDS.items()}


def staging_from_sources(sources: dict[str, DataFrame]) -> Staging:
    staged = {m: stage(sources[src], m) for m, (src, _) in STAGING_RENAMES.items()}
    return Staging(
        customers=staged["stg_customers"], orders=staged["stg_orders"],
        lineitem=staged["stg_lineitem"], part=staged["stg_part"],
        partsupp=staged["stg_partsupp"], supplier=staged["stg_supplier"],
        nation=staged["stg_nation"], region=staged["stg_region"],
    )


def lines_with_load_time(order_lines: DataFrame) -> DataFrame:
    """Staged order lines that keep the landing timestamp ``loaded_at``."""
    _, renames = STAGING_RENAMES["stg_lineitem"]
    return order_lines.select([F.col(src).alias(dst) for src, dst in renames] + [F.col("loaded_at")])


def load_staging(spark: SparkSession, base_dir: str) -> Staging:
    """Staged views over the sources under ``base_dir``, each read on first use."""
    def loader(model: str):
        source = STAGING_RENAMES[model][0]
        return lambda: stage(read_source(spark, base_dir, source), model)
    return Staging(**{field: loader(model) for field, model in _FIELDS.items()})
