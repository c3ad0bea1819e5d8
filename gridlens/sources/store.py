"""Write result tables as immutable versions and find the latest one.

Each run writes to a fresh folder ``<base>/<name>/v=<time>-<id>``; nothing is
ever deleted or overwritten in place, so a rerun replaces the table by adding a
newer version, and a reader never sees a half-written one (Spark writes
``_SUCCESS`` last). Read a table with ``read_latest``; its folder as a whole
holds the rows of every run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import new_run_id


def version_path(base: str, name: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{name}/v={stamp}-{new_run_id()}"


def write_version(df: DataFrame, base: str, name: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, header: bool = True) -> str:
    """Write ``df`` as a new version of table ``name`` under ``base``; return its path."""
    path = version_path(base, name)
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", str(header).lower())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def latest_version_path(spark: SparkSession, base: str, name: str) -> str | None:
    """Path of the newest complete version of table ``name``, or None."""
    root, fs = _fs(spark, f"{base.rstrip('/')}/{name}" if name else base.rstrip("/"))
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v="):
            if fs.exists(child.suffix("/_SUCCESS")):
                done.append(child.toString())
    return max(done, key=lambda p: p.rsplit("/", 1)[-1]) if done else None


def read_latest(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame | None:
    """Table ``name`` as its latest complete run wrote it, or None if there is none yet."""
    path = latest_version_path(spark, base, name)
    return None if path is None else spark.read.option("header", "true").format(fmt).load(path)


def write_text(spark: SparkSession, lines: list[str], base: str, name: str) -> str:
    """Write a short text document (a few summary lines) as a new version."""
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    return write_version(df.coalesce(1), base, name, fmt="text")


def write_tables(tables: dict[str, DataFrame], base: str, fmt: str = "csv") -> dict[str, str]:
    """Write each named result table as a new version under ``base`` (CSV with a header by default)."""
    return {name: write_version(df, base, name, fmt=fmt) for name, df in tables.items()}
