"""Turn a feed of versioned submissions into add/retract changes, and keep an
aggregate table current from those changes.

A record (key) may be resubmitted with a later version; only its latest
version may count. The stateful step keeps the latest version per key in the
stream's checkpointed state store and emits, for each newer version, a
retraction of the old contribution and an addition of the new one. Summing the
changes per group therefore always equals the aggregate over current versions,
whatever the arrival order.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlens.sources import store

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _packed(rows: pd.DataFrame) -> bytes:
    """A bucket's records as one value of the state store, which takes and gives it without looking at single records."""
    table = pa.Table.from_pandas(rows, preserve_index=False).replace_schema_metadata()
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpacked(value: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(value).read_pandas()


def _change_rows(key: Sequence[str], groups: Sequence[str], values: Sequence[str], version: str,
                 stored: Sequence[str]):
    def newest(rows: pd.DataFrame) -> pd.DataFrame:
        # Copies share a version.
        return rows.sort_values(version, kind="stable", na_position="first").drop_duplicates(list(key), keep="last")

    def changes(bucket, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # The latest version of each record in this batch; only these are held, however often records are resent.
        pdf = functools.reduce(lambda seen, part: newest(pd.concat([seen, part[list(stored)]], ignore_index=True)),
                               pdfs, None)
        old = _unpacked(state.get[0]) if state.exists else pdf.iloc[0:0]
        m = pdf.merge(old, on=list(key), how="left", suffixes=("", "_old"), indicator=True)
        seen = (m["_merge"] == "both").to_numpy()
        newer = ~seen | (m[version] > m[f"{version}_old"]).to_numpy()

        def side(rows: pd.DataFrame, suffix: str, sign: int) -> pd.DataFrame:
            out = {g: rows[g if g in key else g + suffix] for g in groups}
            for v in values:
                out[f"d_{v}"] = sign * rows[v + suffix].astype("float64").fillna(0.0)
            out["d_count"] = sign
            return pd.DataFrame(out, index=rows.index)

        if newer.any():
            parts = [side(m[newer & seen], "_old", -1)] if (newer & seen).any() else []
            yield pd.concat([*parts, side(m[newer], "", 1)], ignore_index=True)
            kept = pd.concat([old, m.loc[newer, list(stored)]], ignore_index=True)
            kept = kept.drop_duplicates(list(key), keep="last")
            state.update((_packed(kept),))
    return changes


def latest_version_changes(stream: DataFrame, key: Sequence[str], version: str,
                           groups: Sequence[str], values: Sequence[str],
                           bucket: Sequence[str] | None = None) -> DataFrame:
    """Add/retract change rows (groups, d_<value>..., d_count) from a stream of versioned records.

    ``version`` must be a BIGINT column (e.g. microseconds of a timestamp).
    Values that are NULL contribute 0 to sums. ``bucket`` (default ``key``)
    names columns, each constant per record, whose values group records into
    one state entry: bucketing many small records (e.g. a meter's hours of
    one month) means one Python call and one state row per bucket rather than
    per record, with the same total state. A call costs some milliseconds
    whatever it holds, so a bucket should have hundreds of records or more.
    """
    key, groups, values = list(key), list(groups), list(values)
    bucket = list(bucket) if bucket else key
    types = {f.name: f.dataType for f in stream.schema.fields}
    out_schema = T.StructType([T.StructField(g, types[g]) for g in groups]
                              + [T.StructField(f"d_{v}", T.DoubleType()) for v in values]
                              + [T.StructField("d_count", T.LongType())])
    stored = list(dict.fromkeys([*key, version, *groups, *values]))
    state_schema = T.StructType([T.StructField("records", T.BinaryType())])
    plain = list(dict.fromkeys([*bucket, *key, version, *groups]))
    rows = stream.select(*plain, *[F.col(v).cast("double").alias(v) for v in values if v not in plain])
    return rows.groupBy(*bucket).applyInPandasWithState(
        _change_rows(key, groups, values, version, stored), out_schema, state_schema, "append",
        GroupStateTimeout.NoTimeout)


def merge_changes_sink(spark: SparkSession, table_dir: str, groups: Sequence[str], values: Sequence[str]):
    """A foreachBatch function folding each micro-batch of changes into the aggregate table.

    Each batch writes a new version ``v=<batch id>-<run>`` holding the previous
    version plus the batch's changes (NULL-safe grouping). A replayed batch
    whose version is already complete is skipped, so a restart neither loses
    nor double-counts a batch.
    """
    groups, values = list(groups), list(values)
    sums = [F.sum(f"d_{v}").alias(f"d_{v}") for v in values] + [F.sum("d_count").alias("d_count")]

    def merge(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        prev = store.latest_version_path(spark, table_dir, "")
        if prev is not None and prev.rsplit("/v=", 1)[-1][:12] >= tag:
            return
        changes = batch.groupBy(*groups).agg(*sums)
        if prev is not None:
            changes = spark.read.parquet(prev).unionByName(changes).groupBy(*groups).agg(*sums)
        path = f"{table_dir.rstrip('/')}/v={tag}-{store.new_run_id()}"
        changes.write.mode("errorifexists").parquet(path)

    return merge


# State in RocksDB lies on the executors' disks and grows past their memory;
# each batch then saves its changes alone instead of all state.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_with_disk_state(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a stream that keeps its state in RocksDB; a stream begun with another store goes on with that one."""
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _packed_table(table_dir: str) -> str:
    """Where a stream with packed state keeps its table and checkpoint; older state can't be gone on with."""
    return f"{table_dir.rstrip('/')}/packed"


def run_to_end(spark: SparkSession, changes: DataFrame, table_dir: str, groups: Sequence[str],
               values: Sequence[str]) -> None:
    """Process everything available now, checkpointing in ``table_dir/packed/_checkpoint``, then stop."""
    table_dir = _packed_table(table_dir)
    writer = (changes.writeStream.foreachBatch(merge_changes_sink(spark, table_dir, groups, values))
              .option("checkpointLocation", f"{table_dir}/_checkpoint").trigger(availableNow=True))
    start_with_disk_state(spark, writer.start).awaitTermination()


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = store.latest_version_path(spark, _packed_table(table_dir), "")
    return spark.read.parquet(path) if path else None
