"""Landing records as compact gzip JSON under ``raw/<source>/YYYY/MM/DD/HH/``.

Spark's own writers only produce ``key=value`` folders, so tasks write the files
themselves: many records per file, and several files for an hour with many
records.  Which file a record goes to depends on the record and on how many its
hour has, never on partitions, so a retried task or a replayed batch writes the
same files again and nothing lands twice.
"""

from __future__ import annotations

from itertools import groupby
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.session import ship_library

MANIFEST_SCHEMA = "path string, size_bytes long, records long"
# Records in a landed file, on average, when an hour has more than this.
RECORDS_PER_FILE = 50_000
# Records without a source or an hour are kept here, outside the hour folders.
UNPLACED = "unplaced"

# The source and hour folders of a landed file path.
LANDED_PATH_REGEX = r"/raw/(.+)/(\d{4}/\d{2}/\d{2}/\d{2})/[^/]+$"


def _writer(root: str, tag: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root)
        rows = ((f"{base}/{folder}/{tag}-{part:05d}.json.gz", record) for batch in batches
                for folder, part, record in zip(batch["folder"], batch["part"], batch["record"]))
        for path, group in groupby(rows, key=lambda row: row[0]):
            fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
            count = 0
            with fs.open_output_stream(path, compression="gzip") as out:
                for count, (_, record) in enumerate(group, 1):
                    out.write(record.encode("utf-8") + b"\n")
            yield pd.DataFrame([(path, fs.get_file_info(path).size, count)], columns=["path", "size_bytes", "records"])

    return write


def land_records(records: DataFrame, root: str, tag: str, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Lazily writes (source, hour_path, record) rows under ``root``; the returned
    manifest (path, size_bytes, records) triggers the writing when evaluated."""
    ship_library()
    folder = F.coalesce(F.concat(F.lit("raw/"), "source", F.lit("/"), "hour_path"), F.lit(UNPLACED))
    placed = records.select(folder.alias("folder"), "record")
    files = placed.groupBy("folder").agg(F.ceil(F.count(F.lit(1)) / records_per_file).alias("files"))
    return (placed.join(files, "folder")
            .select("folder", F.pmod(F.xxhash64("record"), "files").alias("part"), "record")
            .repartition("folder", "part").sortWithinPartitions("folder", "part")
            .mapInPandas(_writer(root, tag), MANIFEST_SCHEMA))


def read_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON lines under ``root/raw`` as (source, hour_path, record)."""
    lines = spark.read.option("recursiveFileLookup", "true").text(f"{root.rstrip('/')}/raw")
    path = F.col("_metadata.file_path")
    return lines.select(F.regexp_extract(path, LANDED_PATH_REGEX, 1).alias("source"),
                        F.regexp_extract(path, LANDED_PATH_REGEX, 2).alias("hour_path"),
                        F.col("value").alias("record"))
