"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions,
# which matters here: one payee holds about a tenth of all documents and one
# department about a third.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "civicpay",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (existing ones win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    one set on the SparkContext).  Every executor must be able to read it, so
    a machine-local temporary folder is never used in its place.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/civicpay/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder for ``job`` that stays the same across restarts for ``key``."""
    name = hashlib.sha256(key.rstrip("/").encode()).hexdigest()
    return f"{work_dir(spark)}/civicpay/{job}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file (a marker or manifest) through Hadoop, or None."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0] if rows else ""


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small write-once text file (a marker or manifest) atomically.

    The text goes to a temporary file that is then renamed into place, so a
    reader sees the whole file or none of it.  An existing file is kept.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    fs = final.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        # The marker was already written by an earlier attempt; keep it and
        # drop the copy this call made.
        fs.delete(tmp, False)
