"""Token ids as Parquet files that can be read in part.

One row is one document: its id, its place in the corpus and its token ids as a list. Rows stand in
ascending order of ``doc_id`` across the files. Ids are held as numbers into a dictionary (two bytes
a token with 50,000 tokens), places and document ids as differences. Row groups have a bounded size,
and an index tells which pages hold which documents: readers of a few documents skip most pages,
and readers of lengths or other columns never touch the ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from moodtick import session
from moodtick.llm import tables
from moodtick.llm.token_words import WordTokens, tokenizer_path

#: The id behind the last token of every document.
END = 2
#: Texts that a task encodes at a time, in bytes.
SLICE_BYTES = 4 << 20


def layout(row_group_bytes: int, page_bytes: int) -> dict[str, str]:
    """Writer settings: version 2 pages hold numbers that are not in a dictionary as differences."""
    rising = ("doc_id", "place")
    return {"compression": "zstd", "parquet.writer.version": "v2", "parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes),
            "parquet.page.row.count.limit": "1000"} | {f"parquet.enable.dictionary#{name}": "false" for name in rising}


def write(documents: DataFrame, path: str, tokenizer: str | None = None, end: int = END, keep: list[str] | None = None,
          row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encodes ``documents`` (doc_id, text) and writes them to the new folder ``path``.

    Every document ends with the id ``end``, so a null or empty text has one token. Documents
    without an id come first; equal ids stand side by side in any order. The columns ``keep`` are
    stored as fields of ``metadata``, where no name can clash. ``tokenizer`` is the path of a
    byte-level tokenizer file that every executor can read.
    """
    session.ship_library()
    file = tokenizer_path(tokenizer)
    named = documents.select("doc_id", "text", F.struct(*(keep or [F.lit(True).alias("stored")])).alias("metadata"))
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("place", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.ArrayType(T.IntegerType())), named.schema["doc_id"], named.schema["metadata"]])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tables.lasting(("word tokens", file), lambda: WordTokens(file))
        part, place = TaskContext.get().partitionId(), 0
        closing = np.array([end], "<u4").tobytes()
        for block in tables.blocks(batches, 1, SLICE_BYTES):
            data = [ids + closing for ids in coder.encode(block.column(1).to_pylist())]
            ends = np.cumsum([len(ids) // 4 for ids in data])
            ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.frombuffer(b"".join(data), "<i4")))
            lengths = np.diff(ends, prepend=0)
            columns = [np.full(len(data), part, np.int32), place + ends - lengths, lengths, ids, block.column(0), block.column(2)]
            place += int(ends[-1])
            yield from pa.table([column if isinstance(column, pa.ChunkedArray) else pa.array(column) if isinstance(column, np.ndarray) else column
                                 for column in columns], names=arrow.names).cast(arrow).combine_chunks().to_batches()

    # Partitions by range are numbered in the order of their ids, so the number of a part gives its place.
    ordered = named.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, schema).write.options(**layout(row_group_bytes, page_bytes)).parquet(f"{path}/documents")
    parts = documents.sparkSession.read.parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")  # one row for each file
    parts.select("part", before.alias("first")).write.parquet(f"{path}/parts")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents (doc_id, start, n_tokens, ids, metadata) of a folder that ``write`` made.

    ``start`` counts the tokens of all documents before. Columns that are not selected are not
    read, and conditions on ``doc_id`` or ``metadata`` skip row groups and pages.
    """
    rows, parts = (spark.read.parquet(f"{path}/{name}") for name in ("documents", "parts"))
    # One small row for each file, however many documents it holds.
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids", "metadata")
