"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs that must survive executor loss (staged report partitions,
    streaming checkpoints, backfill progress) live below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, uniquely named folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/promoledger/{kind}/{uuid.uuid4().hex}"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows, so its cost is bounded no
    matter how large ``df`` turns out to be.
    """
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    Beyond the bound the plan is left to the optimizer (shuffle join, or an
    adaptive broadcast once the real size is known at run time).
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder) on its file system."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def ship_library_by_value() -> None:
    """Pickle this library's functions by value into Python tasks.

    Python UDFs defined here (and the caller functions they wrap) then run
    on executors that do not have the package installed.
    """
    import promoledger
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(promoledger)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate result once and cut its lineage.

    The rows go to the reliable checkpoint folder (``spark.checkpoint.dir``),
    so later actions read them back instead of recomputing the plan, and a
    lost executor does not force a recomputation from the sources.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make checkpoints possible: use the cluster's folder, else a fresh one on a single machine.

    A cluster must name a shared folder in ``spark.checkpoint.dir``. Only a
    ``local[...]`` session, where driver and tasks share one disk, gets a
    folder of its own when that setting is missing.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(root)


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (overwriting it) on the shared file system."""
    hpath, fs = _hadoop_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    hpath, fs = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]
