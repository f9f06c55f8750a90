"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 200_000

# Temporary work folders of local sessions, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a temporary folder, the same one for the whole application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not re.fullmatch(r"local(\[[^,\]]*(,[^,\]]*)?\])?", context.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if context.applicationId not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="plaudit-")
        context.setCheckpointDir(_LOCAL_ROOTS[context.applicationId])
    return _LOCAL_ROOTS[context.applicationId]


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work root."""
    root = work_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and the join shuffles.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Set up what operators with Python tasks and checkpoints need: the package on every executor and a shared folder."""
    work_root(spark)
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Operators that run Python on the executors (``mapInPandas``, pandas UDFs)
    call this once per application; the package is zipped into the shared work
    folder (through the Hadoop file system, so any cluster store works) and
    added with ``addPyFile``, the same as ``--py-files`` would.
    """
    import importlib.util
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(importlib.util.find_spec("plaudit").origin)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("plaudit", os.path.relpath(full, package_dir)))
    target = f"{work_root(spark)}/pyfiles-{uuid.uuid4().hex[:12]}/plaudit.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it has fewer partitions than cores.

    A small input stored as one file and row group scans as a single task, and
    CPU-heavy parsing after it would run on one core. Only then is it
    round-robin repartitioned; a large input already has enough partitions and
    is left alone, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def written(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back."""
    path = f"{fresh_folder(df.sparkSession, purpose)}/table.parquet"
    (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    shared checkpoint folder.

    Used where one intermediate feeds several branches of a plan: the branches
    prune different columns, so Spark could not reuse one exchange and would
    recompute the whole upstream per branch. The checkpoint keeps the frame's
    partitioning, and a lost executor costs a re-read, not a recomputation.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
