"""Where jobs write, and an all-or-nothing publish of a set of tables.

Parquet folders have no transactions, so a set of tables is published as a *version*: every table
is written under ``<root>/versions/<version_id>/<table>``, and only after all of them are written
(and audited) is one row appended to the manifest table ``<root>/_manifest``. Readers resolve the
newest version listed in the manifest, so they see the previous set or the new one, never a mix. A
failed or stopped load leaves an unlisted folder that no reader opens. This assumes one writer per
root at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version_id", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``; without one, the session's
    table warehouse folder (``spark.sql.warehouse.dir``), where Spark writes managed tables."""
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share, or pass out=")
    return configured.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several readers: write it to the shared folder and read it back.

    This also cuts the lineage, so a lost executor does not repeat the work behind it."""
    path = new_run_dir(df.sparkSession, "stage")
    write_table(df, path)
    return read_back(df.sparkSession, path, df.schema)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tallyhouse/{label}/{stamp}-{uuid.uuid4().hex[:8]}"


def output_dir(spark: SparkSession, out: str | None, label: str) -> str:
    return out.rstrip("/") if out else new_run_dir(spark, label)


#: Stored tables take about a third less than with Spark's default codec.
CODEC = "zstd"


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path, compression=CODEC)


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table stored at ``path``, or no rows if nothing has been written there yet."""
    try:
        return read_back(spark, path, schema)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the table ``name`` under ``root`` by ``df``, in one step for its readers."""
    version = new_version_id()
    write_version({name: df}, f"{root}/{name}", version)
    commit_version(df.sparkSession, f"{root}/{name}", version, [name])
    return read_back(df.sparkSession, version_path(f"{root}/{name}", version, name), df.schema)


def published_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame | None:
    """What :func:`publish_table` wrote last, or ``None``."""
    version = latest_version(spark, f"{root}/{name}")
    return read_back(spark, version_path(f"{root}/{name}", version, name), schema) if version else None


def _manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def version_path(root: str, version_id: str, table: str) -> str:
    return f"{root.rstrip('/')}/versions/{version_id}/{table}"


def new_version_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest committed version of ``root``, or ``None`` before the first commit."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(root))
        row = manifest.orderBy(F.desc("committed_at"), F.desc("version_id")).select("version_id").first()
    except Exception as err:  # a root nobody has published to yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return row["version_id"] if row else None


def write_version(tables: Mapping[str, DataFrame], root: str, version_id: str) -> None:
    """Write every table of a version; nothing is visible to readers yet.

    The tables are independent, so their write jobs are submitted side by side and share the
    cluster; the first failure is raised once all have finished.
    """
    side_by_side({name: lambda n=name, df=df: write_table(df, version_path(root, version_id, n)) for name, df in tables.items()})


def side_by_side(jobs: Mapping[str, Callable[[], Any]]) -> dict[str, Any]:
    """Results of independent jobs that share the cluster; the first failure is raised once all have ended."""
    if len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=min(len(jobs), 8)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
    return {name: future.result() for name, future in futures.items()}


def commit_version(spark: SparkSession, root: str, version_id: str, names: Iterable[str]) -> None:
    """Make a written version the newest one, in a single appended manifest row."""
    row = [(version_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), list(names))]
    spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(_manifest_path(root))


def read_version(
    spark: SparkSession, root: str, version_id: str, schemas: Mapping[str, T.StructType]
) -> dict[str, DataFrame]:
    return {name: read_back(spark, version_path(root, version_id, name), schema) for name, schema in schemas.items()}
