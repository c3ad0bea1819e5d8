"""Load a landed table by name with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources import schemas

SCHEMAS: dict[str, T.StructType] = {
    "outage_reports": schemas.OUTAGE_REPORTS,
    "generation_reports": schemas.GENERATION_REPORTS,
    "coal_stocks": schemas.COAL_STOCKS,
    "grid_readings": schemas.GRID_READINGS,
    "renewable_generation": schemas.RENEWABLE_GENERATION,
    "installed_capacity": schemas.INSTALLED_CAPACITY,
    "energy_balance": schemas.ENERGY_BALANCE,
    "capacity_pages": schemas.CAPACITY_PAGES,
    "dispatch_offers": schemas.DISPATCH_OFFERS,
    "dispatch_demand": schemas.DISPATCH_DEMAND,
    "demand_bids": schemas.DEMAND_BIDS,
    "plan_peaks": schemas.PLAN_PEAKS,
    "build_options": schemas.BUILD_OPTIONS,
    "storage_projects": schemas.STORAGE_PROJECTS,
    "technology_costs": schemas.TECHNOLOGY_COSTS,
}


def require_columns(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name and cast; raise on a missing column.

    Extra columns are dropped, so the scan reads only declared columns and
    Catalyst prunes further to what each query uses.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"table {table!r} lacks required column(s): {', '.join(missing)}")
    return df.select([
        F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name)
        for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path pattern for streaming table ``name``: the file source needs a folder or a
    glob, so a single-file table is named by a one-file glob."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None):
    """Read table ``name`` as a stream with its declared schema, after checking its columns by name."""
    require_columns(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table at ``path`` and bind it to the declared schema of ``name``."""
    return require_columns(spark.read.parquet(path), SCHEMAS[name], name)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return read_table(spark, table_path(data_dir, name), name)
