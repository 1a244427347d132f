"""Incremental refresh of the line pricing fact.

Each run prices only the lines that landed since the last committed run (its
``loaded_at`` high-water mark), plus the lines still pending because their
order or supply offer had not arrived yet; lines that now find both move
into the fact, the rest stay pending. The table therefore always equals a
full rebuild over the lines loaded so far, whatever the run boundaries.

A run writes its fact rows and its pending lines to folders of its own and
then commits by writing one small state file naming them and the new
high-water mark. Readers only read folders named by committed state files,
so a run stopped before its commit leaves nothing visible, and the rerun
neither loses nor doubles rows. Offers and parts are taken as they are at
each run; a catalogue that changes rows already priced needs a full rebuild.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermarts.plans import revenue
from ordermarts.sources.reader import SOURCE_SCHEMAS
from ordermarts.sources.staging import Staging, lines_with_load_time, stage


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@dataclass(frozen=True)
class RunState:
    """A committed run: its number, the high-water mark of ``loaded_at`` in
    microseconds since the epoch (time-zone free), and its folders."""

    run: int
    high_water: int | None
    data: tuple[str, ...]
    pending: str | None


class IncrementalLinePricing:
    """The line pricing fact kept up to date run by run under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # --- state -----------------------------------------------------------------
    def _state_dir(self) -> str:
        return f"{self.path}/_state"

    def committed(self) -> list[RunState]:
        fs, p = _fs(self.spark, self._state_dir())
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("run=") and name.endswith(".json"):
                stream = fs.open(st.getPath())
                try:
                    raw = bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
                finally:
                    stream.close()
                d = json.loads(raw.decode("utf-8"))
                out.append(RunState(d["run"], d["high_water"], tuple(d["data"]), d["pending"]))
        return sorted(out, key=lambda s: s.run)

    def _commit(self, state: RunState) -> None:
        fs, final = _fs(self.spark, f"{self._state_dir()}/run={state.run:08d}.json")
        _, tmp = _fs(self.spark, f"{self._state_dir()}/.run={state.run:08d}-{uuid.uuid4().hex}.tmp")
        body = json.dumps({"run": state.run, "high_water": state.high_water,
                           "data": list(state.data), "pending": state.pending})
        out = fs.create(tmp, False)
        out.write(bytearray(body.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, final):
            raise RuntimeError(f"run {state.run} was committed by another writer")

    # --- reading ---------------------------------------------------------------
    def read(self) -> DataFrame:
        """The fact as of the last committed run."""
        folders = [f for s in self.committed() for f in s.data]
        if not folders:
            return self._empty_fact()
        return self.spark.read.parquet(*folders)

    def _empty_fact(self) -> DataFrame:
        schema = revenue.fact_line_pricing_analysis(self._empty_staging()).schema
        return self.spark.createDataFrame([], schema)

    def _empty_staging(self) -> Staging:
        empty = {name: self.spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}
        return Staging(customers=stage(empty["customers"], "stg_customers"),
                       orders=stage(empty["order_headers"], "stg_orders"),
                       lineitem=stage(empty["order_lines"], "stg_lineitem"),
                       part=stage(empty["parts"], "stg_part"),
                       partsupp=stage(empty["partsupp"], "stg_partsupp"),
                       supplier=stage(empty["suppliers"], "stg_supplier"),
                       nation=stage(empty["nations"], "stg_nation"),
                       region=stage(empty["regions"], "stg_region"))

    # --- one run -----------------------------------------------------------------
    def run(self, stg: Staging, order_lines: DataFrame, upto: int | None = None,
            before_commit: Callable[[int], None] | None = None) -> RunState:
        """Price the lines loaded after the high-water mark (and up to ``upto``,
        microseconds since the epoch).

        ``stg`` holds the other sources as they are now; ``order_lines`` is the
        raw line source with ``loaded_at``.
        """
        history = self.committed()
        last = history[-1] if history else RunState(0, None, (), None)
        run_id = last.run + 1
        wanted = [*revenue.PRICED_COLUMNS, "loaded_at"]
        lines = lines_with_load_time(order_lines).select(wanted)
        loaded = F.unix_micros(F.col("loaded_at"))
        new = lines
        if last.high_water is not None:
            new = new.filter(loaded > F.lit(last.high_water))
        if upto is not None:
            new = new.filter(loaded <= F.lit(upto))
        candidates = new
        if last.pending is not None:
            candidates = candidates.unionByName(self.spark.read.parquet(last.pending).select(wanted))
        # Joined once for both outputs, so lines and orders are shuffled once in a run.
        found = revenue.with_order_and_offer(stg, candidates).persist()
        try:
            newest = new.agg(F.max(F.unix_micros(F.col("loaded_at")))).first()[0]
            high_water = upto if upto is not None else (newest if newest is not None else last.high_water)
            token = f"run={run_id:08d}-{uuid.uuid4().hex[:12]}"
            data_dir = f"{self.path}/data/{token}"
            pending_dir = f"{self.path}/pending/{token}"
            priced = revenue.with_money(found.where("_ready"))
            revenue.fact_line_pricing_analysis(stg, priced).write.mode("errorifexists").parquet(data_dir)
            found.where("not _ready").select(wanted).write.mode("errorifexists").parquet(pending_dir)
        finally:
            found.unpersist()
        if before_commit is not None:
            before_commit(run_id)
        state = RunState(run_id, high_water, (data_dir,), pending_dir)
        self._commit(state)
        return state
