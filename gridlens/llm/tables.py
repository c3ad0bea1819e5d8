"""Reading text tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import new_run_id, work_dir

# Spark then deletes the shuffle files of a query when it ends, not when the driver happens to collect garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A million keys of eight bytes take some tens of megabytes in each executor.
SENT_ROWS = 1_000_000
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sent_if_small(keys: DataFrame) -> DataFrame:
    """A written table of keys for a join: sent to every task up to ``SENT_ROWS`` rows, shuffled beyond.

    The other side, often whole texts, then stays where it is.
    """
    return F.broadcast(keys) if keys.count() <= SENT_ROWS else keys


class Scratch:
    """Intermediate tables of one run, written to the shared folder as Parquet.

    A written table cuts the lineage: work after it survives the loss of an
    executor without repeating what came before it. Every run has a new folder
    below the session's shared work folder.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = work_dir(spark, "llm", f"{name}-{new_run_id()}")
        self.count = 0
        self.paths: dict[int, str] = {}

    def keep(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new table and return it as read back."""
        self.count += 1
        path = f"{self.base}/{self.count}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        before = self.spark.conf.get(CLEAN_UP, "false")
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            writer.parquet(path)
        finally:
            self.spark.conf.set(CLEAN_UP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        return table

    def discard(self, table: DataFrame) -> None:
        """Delete a table that ``keep`` returned, once nothing reads it any more."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table)))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def with_copy_key(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``copy_key``: equal for rows of equal text, null for a null text."""
    return docs.withColumn("copy_key", F.md5(F.col(text).cast("binary")))
