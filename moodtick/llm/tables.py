"""Row-wise Python over Arrow batches, and tables that outlive the plan that made them."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from moodtick import session

#: Texts whose Python objects a task holds at a time.
SLICE_ROWS = 512


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the cluster's shared folder and read back.

    This cuts the lineage: later stages, and tasks that run again after an executor is lost,
    read the files. They stay until the shared folder is cleaned, as checkpoints do.
    """
    return written_to(df, name)[0]


def written_to(df: DataFrame, name: str, file_rows: int = 0) -> tuple[DataFrame, str]:
    """As ``written``, with the new folder's path for ``remove``; files of at most ``file_rows`` rows, if given."""
    path = session.new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove(spark: SparkSession, path: str) -> None:
    """Removes a folder that ``written_to`` made in this run and that nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def values_of(column: pa.Array) -> list:
    """A column's values as Python objects; lists of numbers as arrays, unless some are null."""
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type) and len(column) and not column.null_count and not column.flatten().null_count:
        return np.split(column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths())[:-1])
    return column.to_pylist()


def others(df: DataFrame, *made: str) -> list[str]:
    """The columns of ``df`` but those named like one that an operator makes (in any case of letters)."""
    taken = {name.lower() for name in made}
    return [name for name in df.columns if name.lower() not in taken]


def with_computed(df: DataFrame, rows: Callable[..., Iterable[tuple]], inputs: list[str], outputs: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns that a Python function computes from slices of its rows.

    ``rows`` gets one list for each of ``inputs`` and returns a tuple for each row, with the
    columns that ``outputs`` declares ("a long, b string"). ``keep`` names the columns to carry
    along; they stay in Arrow and never become Python objects. By default these are all columns but
    those that the computed ones replace, because they have their names.
    """
    session.ship_library()
    added = T.StructType.fromDDL(outputs)
    keep = others(df, *added.names) if keep is None else keep
    schema = T.StructType([df.schema[name] for name in keep] + added.fields)
    arrow, types = to_arrow_schema(schema), list(to_arrow_schema(added).types)
    n = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                found = list(rows(*map(values_of, part.columns[n:])))
                new = [pa.array(values, kind) for values, kind in zip(zip(*found), types)]
                old = [column.cast(kind) for column, kind in zip(part.columns[:n], arrow.types)]
                yield pa.RecordBatch.from_arrays([*old, *new], schema=arrow)

    carried = [F.col(f"`{name}`") for name in keep]
    return df.select(*carried, *(F.col(f"`{name}`").alias(f"in_{i}") for i, name in enumerate(inputs))).mapInArrow(run, schema)


def lasting(key: tuple, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept for the life of this Python worker, which runs many tasks one after another.

    The library may have been sent with the task, in which case its own module variables are new for
    each task. So the object is held by a module of its own.
    """
    shelf = vars(sys.modules.setdefault("moodtick_lasting", types.ModuleType("moodtick_lasting"))).setdefault("objects", {})
    if key not in shelf:
        shelf[key] = make()
    return shelf[key]


def blocks(batches: Iterable[pa.RecordBatch], text: int, limit: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables with about ``limit`` bytes in their column number ``text``.

    A table holds more only where its last row does.
    """
    waiting, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = min(batch.num_rows, int(np.searchsorted(ends, before + limit - size)) + 1)
            waiting.append(batch.slice(start, end - start))
            size += int(ends[end - 1]) - before
            start = end
            if size >= limit:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)
