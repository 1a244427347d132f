"""Readers for the eight raw order-management sources.

Each source is one Parquet dataset (a file or a folder of files) named after
the table under a base folder. Columns are conformed to the declared types;
a missing declared column is an error, never silently invented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
KEY = T.LongType()

# Declared column types of the raw sources, in source column order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "regions": T.StructType([
        T.StructField("r_regionkey", KEY),
        T.StructField("r_name", T.StringType()),
        T.StructField("r_comment", T.StringType()),
    ]),
    "nations": T.StructType([
        T.StructField("n_nationkey", KEY),
        T.StructField("n_name", T.StringType()),
        T.StructField("n_regionkey", KEY),
        T.StructField("n_comment", T.StringType()),
    ]),
    "customers": T.StructType([
        T.StructField("c_custkey", KEY),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_address", T.StringType()),
        T.StructField("c_nationkey", KEY),
        T.StructField("c_phone", T.StringType()),
        T.StructField("c_acctbal", MONEY),
        T.StructField("c_mktsegment", T.StringType()),
        T.StructField("c_comment", T.StringType()),
    ]),
    "suppliers": T.StructType([
        T.StructField("s_suppkey", KEY),
        T.StructField("s_name", T.StringType()),
        T.StructField("s_address", T.StringType()),
        T.StructField("s_nationkey", KEY),
        T.StructField("s_phone", T.StringType()),
        T.StructField("s_acctbal", MONEY),
        T.StructField("s_comment", T.StringType()),
    ]),
    "parts": T.StructType([
        T.StructField("p_partkey", KEY),
        T.StructField("p_name", T.StringType()),
        T.StructField("p_mfgr", T.StringType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
        T.StructField("p_size", T.IntegerType()),
        T.StructField("p_container", T.StringType()),
        T.StructField("p_retailprice", MONEY),
        T.StructField("p_comment", T.StringType()),
    ]),
    "partsupp": T.StructType([
        T.StructField("ps_partkey", KEY),
        T.StructField("ps_suppkey", KEY),
        T.StructField("ps_availqty", T.IntegerType()),
        T.StructField("ps_supplycost", MONEY),
        T.StructField("ps_comment", T.StringType()),
    ]),
    "order_headers": T.StructType([
        T.StructField("o_orderkey", KEY),
        T.StructField("o_custkey", KEY),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", MONEY),
        T.StructField("o_orderdate", T.DateType()),
        T.StructField("o_orderpriority", T.StringType()),
        T.StructField("o_clerk", T.StringType()),
        T.StructField("o_shippriority", T.IntegerType()),
        T.StructField("o_comment", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "order_lines": T.StructType([
        T.StructField("l_orderkey", KEY),
        T.StructField("l_partkey", KEY),
        T.StructField("l_suppkey", KEY),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", MONEY),
        T.StructField("l_extendedprice", MONEY),
        T.StructField("l_discount", MONEY),
        T.StructField("l_tax", MONEY),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.DateType()),
        T.StructField("l_commitdate", T.DateType()),
        T.StructField("l_receiptdate", T.DateType()),
        T.StructField("l_shipinstruct", T.StringType()),
        T.StructField("l_shipmode", T.StringType()),
        T.StructField("l_comment", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
}

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)

# Bookings beside the eight order-management sources; only the acquisition report reads them.
BOOKING_SCHEMAS: dict[str, T.StructType] = {
    "acquisition_spend": T.StructType([
        T.StructField("as_spendkey", KEY),
        T.StructField("as_segment", T.StringType()),
        T.StructField("as_spenddate", T.DateType()),
        T.StructField("as_channel", T.StringType()),
        T.StructField("as_amount", MONEY),
    ]),
}


def conform(df: DataFrame, schema: T.StructType, table: str = "") -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"source {table or '?'} lacks declared columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def source_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base_dir: str, name: str, infer: bool = False) -> DataFrame:
    """Read one source under ``base_dir`` with its declared column types.

    A declared column that the files lack is an error; this looks at one file's
    footer and reads no rows. The declared schema is then given to the reader;
    filters and column pruning reach the Parquet scan. Files whose physical types differ from the
    declared ones can be read with ``infer=True``, which casts after reading.
    """
    schemas = SOURCE_SCHEMAS | BOOKING_SCHEMAS
    if name not in schemas:
        raise KeyError(f"unknown source {name!r}; expected one of {tuple(schemas)}")
    schema = schemas[name]
    found = conform(spark.read.parquet(source_path(base_dir, name)), schema, name)
    if infer:
        return found
    return spark.read.schema(schema).parquet(source_path(base_dir, name))


def load_sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All eight sources, keyed by table name (lazy; nothing is read yet)."""
    return {name: read_source(spark, base_dir, name) for name in SOURCE_NAMES}
