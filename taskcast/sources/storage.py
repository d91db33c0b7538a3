"""Write-once dataset versions, commit markers and the job work folder.

Every dataset, table, message folder and model is a folder of versions; a
version is published only when its commit marker exists, so a failed job or a
lost executor never exposes half-written data, and no job ever deletes data.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class TargetExistsError(RuntimeError):
    """Raised when a job would replace an existing dataset without ``force``."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def version_name(prefix: str = "v", order: int | None = None) -> str:
    """A new, unique, name-sortable version folder name (time or ``order`` first)."""
    key = order if order is not None else int(time.time() * 1000)
    return f"{prefix}{key:013d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, target: str, prefix: str = "v") -> list[tuple[int, str]]:
    """(order, path) of committed versions below ``target``, ascending.

    A version is a folder ``<prefix><order>-<id>`` holding a commit marker:
    Spark's ``_SUCCESS`` for data written by a job, or ``_COMMITTED``.
    """
    fs, hpath = _hadoop_path(spark, target)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        head, _, _ = name.partition("-")
        if not (status.isDirectory() and head.startswith(prefix) and head[len(prefix):].isdigit()):
            continue
        p = status.getPath()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) or fs.exists(
            jvm.org.apache.hadoop.fs.Path(p, "_COMMITTED")
        ):
            found.append((int(head[len(prefix):]), p.toString()))
    return sorted(found)


def latest_version(spark: SparkSession, target: str, prefix: str = "v") -> str | None:
    """Path of the newest committed version below ``target``, or None."""
    done = committed_versions(spark, target, prefix)
    return done[-1][1] if done else None


def write_dataset(
    df: DataFrame, target: str, force: bool = False, fmt: str = "parquet", **options
) -> str:
    """Write ``df`` as a new version of the dataset ``target`` and return its path.

    Datasets are write-once folders: a target that already holds a committed
    version is refused unless ``force`` is given, and with ``force`` the new
    data becomes the newest version while earlier versions stay untouched, so
    nothing a caller points at is ever deleted. Readers take the newest
    committed version (:func:`read_dataset`); a failed write never commits.
    """
    spark = df.sparkSession
    if not force and latest_version(spark, target) is not None:
        raise TargetExistsError(f"{target} exists; pass force=True to publish a new version")
    path = f"{target.rstrip('/')}/{version_name()}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return path


def read_dataset(spark: SparkSession, target: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the newest committed version of the dataset ``target``."""
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version below {target}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_parquet(df: DataFrame, target: str, force: bool = False) -> str:
    """Write a prepared dataset as a new Parquet version of ``target``."""
    return write_dataset(df, target, force)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for durable job state.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    Models, snapshots, stream checkpoints and lineage cuts all live below it,
    so they survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running taskcast jobs"
            )
        # A single-machine session has no cluster-wide folder; its own disk is shared.
        root = tempfile.mkdtemp(prefix="taskcast-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder below the work root for one run of a job."""
    return f"{work_root(spark)}/taskcast/{kind}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's reliable checkpoints (RDD and iterative ML) below the work folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark) + "/taskcast/checkpoints")


def mark_done(spark: SparkSession, path: str) -> None:
    """Create an empty commit marker file ``path/_COMMITTED``."""
    fs, hpath = _hadoop_path(spark, path.rstrip("/") + "/_COMMITTED")
    fs.create(hpath, True).close()
