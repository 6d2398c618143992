"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import io
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.files import HadoopDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PACKAGE_ARCHIVE = "tillcast-sources.zip"

_distribution_lock = threading.Lock()


def resolve_scratch_root(configured_dir: str | None, master: str) -> str:
    """Return the configured directory, falling back to a temporary directory in local mode only."""
    if configured_dir:
        return configured_dir
    if master == "local" or master.startswith("local["):
        return tempfile.mkdtemp(prefix="tillcast-")
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory under the shared scratch root, initializing it if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            resolve_scratch_root(spark.conf.get(CHECKPOINT_DIR_KEY, None), sc.master)
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_app_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, which is smaller than a `checkpoint` and allows column pruning.

    The table is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = get_app_scratch_dir(spark)
    path = f"{scratch_dir}/{HadoopDirectory(spark, scratch_dir).make_temporary_subfolder(prefix)}"
    df.write.parquet(path, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python workers can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    with _distribution_lock:
        # If the package is not a directory, it was submitted as an archive and the executors already have it.
        if not package_dir.is_dir() or any(
            path.endswith(PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        archive_dir = new_scratch_path(spark, "code")
        HadoopDirectory(spark, archive_dir).create_file(
            PACKAGE_ARCHIVE, buffer.getvalue()
        )
        spark.sparkContext.addPyFile(f"{archive_dir}/{PACKAGE_ARCHIVE}")
