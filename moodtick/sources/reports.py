"""Ad-hoc report input: JSON lines, multi-line JSON documents or headed CSV."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json(spark: SparkSession, path: str, documents: bool = True) -> DataFrame:
    """Each file as one JSON document, or each line as one record; an array gives a row per element."""
    return spark.read.option("multiLine", documents).json(path)


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred types; quoted values may hold commas, doubled quotes and line breaks."""
    return (spark.read.option("header", True).option("inferSchema", True).option("multiLine", True)
            .option("escape", '"').csv(path))


def _is_json(line: str) -> bool:
    try:
        return isinstance(json.loads(line), (dict, list))
    except ValueError:
        return False


def read_report_input(spark: SparkSession, path: str, fmt: str = "auto") -> DataFrame:
    """Report input as 'json', 'csv' or 'auto'.

    In auto mode the first line that is not blank decides: a whole JSON value
    means JSON lines, the start of one a JSON document, anything else CSV.
    Input that starts like a document but holds none is read as CSV too.
    """
    if fmt not in ("json", "csv", "auto"):
        raise ValueError(f"unknown report input format {fmt!r}")
    if fmt == "csv":
        return read_headed_csv(spark, path)
    first = spark.read.text(path).where(F.trim("value") != "").first()
    if first is None:
        raise ValueError(f"{path} holds neither JSON nor CSV: it is empty")
    if fmt == "json" or first[0].lstrip("\ufeff \t")[:1] in ("{", "["):
        found = read_json(spark, path, documents=not _is_json(first[0]))
        if fmt == "json" or not set(found.columns) <= {"_corrupt_record"}:
            return found
    return read_headed_csv(spark, path)
