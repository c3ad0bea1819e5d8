"""Keep the curated outage table current by merging daily submission batches.

Each run merges every submission not yet applied into the stored table by
report id: a submission replaces the stored row only when its ``reported_at`` is
later. What has been applied is recorded by submission (report id and
``reported_at``), so a day may arrive in any number of parts. Because "latest
wins" does not depend on order or grouping, one pass over all that is pending
gives the same table as applying it one day at a time.

Storage layout under the store folder (every commit is a new folder, nothing
is rewritten in place):

* ``commits/v=<seq>-<id>/current``  the table after the commit
* ``commits/v=<seq>-<id>/applied``  the submissions that commit applied
* ``commits/v=<seq>-<id>/_committed`` written last; marks the commit complete
* ``history/v=<seq>-<id>``          versions replaced by that commit

A run that stops before writing ``_committed`` leaves no trace in what readers
or the next run see, so a restart neither skips nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.session import feed_key, new_run_id, work_dir
from gridlens.sources import load, store
from gridlens.operators.versions import latest_version

COLUMNS = ("report_id", "date", "power_station", "cap_under_outage", "monitored_capacity", "reported_at")


def _commits(spark: SparkSession, base: str) -> list[str]:
    root, fs = store._fs(spark, f"{base}/commits")
    if not fs.exists(root):
        return []
    done = [s.getPath().toString() for s in fs.listStatus(root)
            if s.isDirectory() and fs.exists(s.getPath().suffix("/_committed/_SUCCESS"))]
    return sorted(done, key=lambda p: p.rsplit("/", 1)[-1])


def submissions(outages: DataFrame) -> DataFrame:
    """Distinct submissions."""
    return outages.select(*COLUMNS).distinct()


def merge_batches(current: DataFrame | None, pending: DataFrame) -> DataFrame:
    """The new current table after upserting ``pending`` submissions into ``current``."""
    batch = latest_version(pending, ["report_id"], "reported_at", count_versions="new_versions")
    if current is None:
        return batch.select(*COLUMNS, F.col("new_versions").alias("versions"))
    o, b = current.alias("o"), batch.alias("b")
    take_b = F.col("o.reported_at").isNull() | (F.col("b.reported_at") > F.col("o.reported_at"))
    return o.join(b, "report_id", "full_outer").select(
        "report_id",
        *[F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in COLUMNS[1:]],
        (F.coalesce(F.col("o.versions"), F.lit(0)) + F.coalesce(F.col("b.new_versions"), F.lit(0)))
        .cast("int").alias("versions"))


def replaced_versions(current: DataFrame | None, pending: DataFrame) -> DataFrame:
    """The submissions of ``current`` and ``pending`` that a later one of the same report replaces."""
    seen = pending if current is None else (
        current.select(*COLUMNS).join(pending, "report_id", "left_semi").unionByName(pending))
    latest = F.max("reported_at").over(Window.partitionBy("report_id"))
    return seen.where("report_id IS NOT NULL").withColumn("_latest", latest).where("reported_at < _latest").drop("_latest")


def merge_outage_submissions(spark: SparkSession, outages: DataFrame, store_dir: str) -> DataFrame:
    """Apply every submission of ``outages`` not yet applied to the table in ``store_dir``; return the table."""
    base = store_dir.rstrip("/")
    commits = _commits(spark, base)
    prev = commits[-1] if commits else None
    subs = submissions(outages)
    if prev is not None:
        applied = spark.read.parquet(*[f"{commit}/applied" for commit in commits])
        current = spark.read.parquet(f"{prev}/current")
        pending = subs.join(applied, ["report_id", "reported_at"], "left_anti")
    else:
        current, pending = None, subs
    # Kept by report, so that no later step has to shuffle them again. Copies go first:
    # a submission resent very often would fill one task.
    pending = pending.repartition("report_id").persist()
    if pending.isEmpty():
        return current if current is not None else subs.withColumn("versions", F.lit(0)).limit(0)
    seq = (int(prev.rsplit("/v=", 1)[-1][:12]) + 1) if prev else 1
    tag = f"v={seq:012d}-{new_run_id()}"
    commit = f"{base}/commits/{tag}"
    replaced_versions(current, pending).write.mode("errorifexists").parquet(f"{base}/history/{tag}")
    merge_batches(current, pending).write.mode("errorifexists").parquet(f"{commit}/current")
    pending.select("report_id", "reported_at").write.mode("errorifexists").parquet(f"{commit}/applied")
    spark.createDataFrame([(seq,)], "seq int").write.mode("errorifexists").parquet(f"{commit}/_committed")
    pending.unpersist()
    return spark.read.parquet(f"{commit}/current")


def merge_outage_submissions_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return merge_outage_submissions(spark, load(spark, data_dir, "outage_reports"),
                                    store_dir or work_dir(spark, "merged", "outage_reports", feed_key(data_dir)))
