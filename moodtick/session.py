"""Session settings shared by every job."""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Landed times, hour folders and display strings are all UTC; text without an
    offset is read as UTC only when the session zone is UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is created and
    registered as the checkpoint folder (this is what tests rely on).  On a
    cluster the setting is required: a machine-local folder would not survive
    the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="moodtick-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/moodtick/{name}-{uuid.uuid4().hex[:12]}"


def ship_library() -> None:
    """Send this library's Python code to executors with the functions that use it.

    Functions of the package are pickled by value, so executors need no
    installed copy of the library.
    """
    import moodtick
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(moodtick)


@contextlib.contextmanager
def staged(df, name: str):
    """Writes ``df`` once to a new folder under the shared folder and yields it read back.

    Used where a result feeds several sinks: the plan runs once, and the lineage
    is cut at a table that survives the loss of executors.  The folder, made
    here, is removed when the block ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"stage-{name}")
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
