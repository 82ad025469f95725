"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicpay.session import fresh_dir


def whole_text(name: str = "text") -> Column:
    """The text column with a missing text read as the empty one."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


_noted: list[list[str]] = []


@contextmanager
def noting_stored(paths: list[str]) -> Iterator[None]:
    """Note the folders that :func:`stored` makes meanwhile, so that they can be deleted in time."""
    _noted.append(paths)
    try:
        yield
    finally:
        _noted.pop()


def delete_stored(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders noted by :func:`noting_stored`; nothing may read them any more."""
    while paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to a new folder under the cluster's shared folder and read it back.

    This cuts the lineage: if an executor is lost later, only the steps after the written
    table run again.
    """
    path = fresh_dir(frame.sparkSession, job)
    if _noted:
        _noted[-1].append(path)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shared_folder(spark: SparkSession, folder: str | None, job: str) -> str:
    """``folder``, or a new one under the cluster's shared folder, as a full URI.

    A path without a scheme is on the cluster's default file system, as everywhere in Spark.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder or fresh_dir(spark, job))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toString()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI from :func:`shared_folder` and the path there, for use inside tasks."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(rest)}")


def numbered(frame: DataFrame, name: str) -> DataFrame:
    """Add a row number, unique but not gapless; keep it by writing the result with :func:`stored`."""
    return frame.withColumn(name, F.monotonically_increasing_id())


def _row_numbers(folder: str, part: int) -> np.ndarray:
    """The row numbers written for one part of a table, if any."""
    system, path = open_folder(f"{folder}/part={part}")
    files = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    found = [parquet.read_table(f.path, filesystem=system, columns=["_row"])["_row"].to_numpy()
             for f in files if f.base_name.endswith(".parquet")]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose number ``_row``, from :func:`numbered`, is among ``dropped``.

    A join would send every text through a shuffle to drop a few.  Instead the numbers are written
    apart for each part of the table, which their high bits tell, and each task reads those of the
    parts that it has before it: rows stay where they are.
    """
    folder = shared_folder(rows.sparkSession, None, "dropped_rows")
    if _noted:
        _noted[-1].append(folder)
    dropped.select("_row", F.shiftright("_row", 33).alias("part")).repartition("part").write.partitionBy("part").parquet(folder)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, gone = None, np.empty(0, np.int64)
        for batch in batches:
            numbers = batch.column(batch.schema.get_field_index("_row")).to_numpy()
            kept = np.ones(len(numbers), bool)
            for p in np.unique(numbers >> 33).tolist():
                if p != part:
                    part, gone = p, _row_numbers(folder, p)
                kept &= ~np.isin(numbers, gone)
            yield batch.filter(pa.array(kept))

    return rows.mapInArrow(keep, rows.schema)


def join_counted(left: DataFrame, right: DataFrame, key: str, weight: str, how: str = "inner") -> DataFrame:
    """Join ``right``, which has one row per key and in ``weight`` the key's number of ``left`` rows.

    Keys that hold over a thousandth of all rows are at most a thousand, so their rows are joined
    by broadcast and stay where they are.  Only the others are shuffled, and none of them is hot.
    """
    bound = F.lit(left.count() / 1000)
    heavy = F.broadcast(right.filter(F.col(weight) > bound))
    light = right.filter(F.col(weight) <= bound)
    return left.join(heavy, key).unionByName(
        left.join(heavy.select(key), key, "left_anti").join(light, key, how))


def adding(*added: str, needs: tuple[str, ...] = ("doc_id", "text")) -> Callable:
    """Let a function ``(docs, ...) -> docs and more columns`` take tables with any other columns.

    Inside the function the columns it ``needs`` have these names and all others have names that
    clash with nothing.  The result has the original names, then the ``added`` columns, which
    replace existing ones of the same name.
    """
    def wrap(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(work)
        def run(docs: DataFrame, *args, **settings) -> DataFrame:
            inside: list[str] = []
            for i, name in enumerate(docs.columns):
                known = name.lower() in needs and name.lower() not in inside
                inside.append(name.lower() if known else f"_c{i}")
            result = work(docs.toDF(*inside), *args, **settings)
            return result.select(*(F.col(a).alias(b) for a, b in zip(inside, docs.columns)
                                   if b.lower() not in added), *added)
        return run
    return wrap
