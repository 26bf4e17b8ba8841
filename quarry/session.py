"""Session helpers: a local session for tests and tools, table loading, work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables (`<folder>/<name>.parquet`)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def quoted_name(name: str) -> str:
    """`database.table` as SQL takes it, whatever characters the parts hold."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs that write tables, stream checkpoints or cut lineage put them here,
    so that they survive the loss of an executor.  Whoever starts the
    session sets it (in the Spark configuration or with setCheckpointDir).
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    root = jdir.get() if jdir.isDefined() else sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if not jdir.isDefined():
        sc.setCheckpointDir(root)
    return root


def has_checkpoint_root(spark: SparkSession) -> bool:
    sc = spark.sparkContext
    return sc._jsc.sc().getCheckpointDir().isDefined() or bool(sc.getConf().get("spark.checkpoint.dir", None))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a path pattern and whose write is complete, in order of name."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(f.getPath().getParent().toString() for f in found)


_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    """This package's modules as a zip archive, built in memory."""
    import io
    import zipfile

    import quarry

    pkg_dir = os.path.dirname(os.path.abspath(quarry.__file__))
    parent = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    return buf.getvalue()


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write bytes to any Hadoop-supported path (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python inside tasks call this.  When the workers'
    PYTHONPATH already holds the package (as with `--py-files` or a local
    session started from the source tree) nothing is done; otherwise the
    package is zipped into the shared checkpoint folder and added with
    `addPyFile`.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import quarry

    parent = os.path.dirname(os.path.dirname(os.path.abspath(quarry.__file__)))
    workers_path = sc.environment.get("PYTHONPATH", "") + os.pathsep + os.environ.get("PYTHONPATH", "")
    if parent in workers_path.split(os.pathsep):
        _SHIPPED.add(app)
        return
    target = os.path.join(new_work_dir(spark, "pyfiles"), "quarry.zip")
    _write_bytes(spark, target, _package_zip())
    sc.addPyFile(target)
    _SHIPPED.add(app)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A table stored as one large row group is read by one task; heavy per-row
    work (regex splitting, chunking) then runs serially.  Large tables made of
    many files already give enough partitions, and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result once under the checkpoint root and read it back.

    Used for results reused several times in one job (such as top-k hits):
    later steps read the written rows instead of recomputing them, and the
    lineage is cut, so a lost executor does not trigger the work again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
