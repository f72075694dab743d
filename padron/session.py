"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def local_session(cores: int = 8, app: str = "padron", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a
    local session without one gets a fresh temporary folder; a cluster session
    without a shared folder is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="padron-"))  # read back by later calls
    return sc.getCheckpointDir().rstrip("/")


_run_folders: set[str] = set()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, unique to this run."""
    return new_folder(shared_dir(spark), name)


def new_folder(parent: str, name: str) -> str:
    """A new folder's path below ``parent``, unique to this run and remembered as its own."""
    folder = f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _run_folders.add(folder)
    return folder


def made_here(path: str) -> bool:
    """Whether ``path`` is, or lies below, a folder that this run made."""
    return any(path == f or path.startswith(f"{f}/") for f in _run_folders)


def drop_written(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that this run wrote below one of its own run folders."""
    if not made_here(path):
        raise ValueError(f"{path} was not made by this run")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a file, in whatever store it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored once as Parquet and read back, so that later steps neither recompute nor lose it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _written_under(df: DataFrame, path: str, setting: str, value: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(setting)
    conf.set(setting, value)
    try:
        return written(df, path)
    finally:
        conf.set(setting, before)


def written_lean(df: DataFrame, path: str) -> DataFrame:
    """As ``written``, with the shuffle files behind ``df`` deleted as soon as it is stored."""
    return _written_under(df, path, SHUFFLE_CLEANUP, "true")


def written_compiled(df: DataFrame, path: str) -> DataFrame:
    """As ``written``, for rows with many computed columns.

    Spark would put them all in one method, and the JVM only interprets methods of more than 8000 bytes.
    """
    return _written_under(df, path, METHOD_LIMIT, "8000")
