"""A tiny set of sources, made up for the tests.

Three lines: A is an ordinary line, B has a part and supplier without an
offer and a large quantity, C belongs to an order that does not exist and has
quantity 0. Order 2 has no lines and is dated outside the calendar;
customer 3 points to a nation that does not exist.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ordermarts.sources.reader import BOOKING_SCHEMAS, SOURCE_SCHEMAS

D = Decimal
day = dt.date
LOADED = dt.datetime(1995, 3, 20, tzinfo=dt.timezone.utc)

ROWS = {
    "regions": [(1, "REGION ONE", "r1")],
    "nations": [(1, "NATION ONE", 1, "n1"), (2, "NATION TWO", 1, "n2")],
    "customers": [
        (1, "Customer#1", "addr 1", 1, "phone 1", D("10.00"), "BUILDING", "c1"),
        (2, "Customer#2", "addr 2", 2, "phone 2", D("20.00"), "MACHINERY", "c2"),
        (3, "Customer#3", "addr 3", 99, "phone 3", D("30.00"), "HOUSEHOLD", "c3"),
    ],
    "suppliers": [
        (1, "Supplier#1", "s addr 1", 1, "s phone 1", D("100.00"), "s1"),
        (2, "Supplier#2", "s addr 2", 2, "s phone 2", D("200.00"), "s2"),
    ],
    "parts": [
        (1, "red part", "Manufacturer#1", "Brand#11", "SMALL PLATED TIN", 5, "SM BOX", D("100.00"), "p1"),
        (2, "blue part", "Manufacturer#2", "Brand#22", "LARGE BRUSHED STEEL", 7, "LG CASE", D("100.00"), "p2"),
    ],
    "partsupp": [(1, 1, 20, D("60.00"), "offer 1-1")],
    "order_headers": [
        (1, 1, "F", D("21200.00"), day(1995, 1, 1), "1-URGENT", "Clerk#1", 0, "o1", LOADED),
        (2, 2, "O", D("0.00"), day(2020, 1, 1), "5-LOW", "Clerk#2", 0, "o2", LOADED),
    ],
    "order_lines": [
        (1, 1, 1, 1, D("10.00"), D("1000.00"), D("0.10"), D("0.05"), "R", "F", day(1995, 1, 8),
         day(1995, 1, 5), day(1995, 1, 11), "NONE", "AIR", "line A", LOADED),
        (1, 2, 2, 2, D("101.00"), D("20200.00"), D("0.05"), D("0.00"), "N", "O", day(1995, 3, 1),
         day(1995, 2, 14), day(1995, 3, 16), "NONE", "REG AIR", "line B", LOADED),
        (9, 1, 1, 1, D("0.00"), D("0.00"), D("0.00"), D("0.00"), "N", "O", day(1995, 1, 8),
         day(1995, 1, 8), day(1995, 1, 8), "NONE", "MAIL", "line C", LOADED),
    ],
    "acquisition_spend": [(1, "BUILDING", day(1995, 1, 1), "mail", D("100.00"))],
}


def _arrow_type(t):
    name = t.simpleString()
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(),
            "timestamp": pa.timestamp("us", tz="UTC"), "decimal(12,2)": pa.decimal128(12, 2)}[name]


def write_tiny_sources(scratch_dir: str) -> str:
    base = os.path.join(scratch_dir, "tiny-sources")
    os.makedirs(base, exist_ok=True)
    for name, rows in ROWS.items():
        fields = (SOURCE_SCHEMAS | BOOKING_SCHEMAS)[name].fields
        schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in fields])
        cols = list(zip(*rows))
        table = pa.table({f.name: pa.array(list(c), type=schema.field(f.name).type)
                          for f, c in zip(fields, cols)}, schema=schema)
        pq.write_table(table, os.path.join(base, f"{name}.parquet"))
    return base


