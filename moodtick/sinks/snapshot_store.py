"""Key-value snapshot store on Parquet, keyed by (coin, current_ts).

Each upsert adds one folder ``commit=<number>`` that holds only its own items;
Spark's ``_SUCCESS`` marker commits it.  Readers take the newest committed item
of each key, so the cost of a commit does not grow with the store, and a failed
upsert is never seen.  Numbers are held as DECIMAL(38,18), as they cross the
store boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from moodtick import schemas
from moodtick.functions.numbers import from_store_decimal, to_store_decimal
from moodtick.sinks import fs


def _commit_number(folder: str) -> int:
    return int(folder.rsplit("commit=", 1)[1].split("/")[0])


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current store (decimals), empty when nothing was committed yet."""
    committed = {_commit_number(p) for p in fs.glob(spark, f"{store}/commit=*/_SUCCESS")}
    if not committed:
        return spark.createDataFrame([], schemas.SNAPSHOT_STORE)
    unfinished = {_commit_number(p) for p in fs.glob(spark, f"{store}/commit=*")} - committed
    schema = StructType(schemas.SNAPSHOT_STORE.fields + [StructField("commit", LongType())])
    items = spark.read.schema(schema).parquet(store).where(~F.col("commit").isin(*unfinished))
    values = F.struct(*[f.name for f in schemas.SNAPSHOT_STORE.fields if f.name not in ("coin", "current_ts")])
    return (items.groupBy("coin", "current_ts").agg(F.max_by(values, "commit").alias("_v"))
            .select("coin", "current_ts", "_v.*"))


def read_store_doubles(spark: SparkSession, store: str) -> DataFrame:
    """The current store with numbers read back as doubles."""
    s = read_store(spark, store)
    return s.select("coin", "current_ts", from_store_decimal("price_usd").alias("price_usd"),
                    "price_sample_count", "sentiment_label",
                    from_store_decimal("sentiment_score").alias("sentiment_score"))


def to_items(rows: DataFrame, run_ts_text) -> DataFrame:
    """Flagship rows as store items stamped with the run time text."""
    ts = F.lit(run_ts_text) if isinstance(run_ts_text, str) else run_ts_text
    return rows.select(F.col("coin").cast("string").alias("coin"), ts.alias("current_ts"),
                       to_store_decimal("price_usd").alias("price_usd"),
                       F.col("price_sample_count").cast("long").alias("price_sample_count"),
                       F.col("sentiment_label").cast("string").alias("sentiment_label"),
                       to_store_decimal("sentiment_score").alias("sentiment_score"))


def upsert(spark: SparkSession, store: str, items: DataFrame) -> str:
    """Puts ``items`` into the store, replacing equal keys; returns the folder of the commit."""
    earlier = [_commit_number(p) for p in fs.glob(spark, f"{store}/commit=*")]
    target = f"{store.rstrip('/')}/commit={max(earlier, default=0) + 1}"
    items.select(*[f.name for f in schemas.SNAPSHOT_STORE.fields]).write.mode("errorifexists").parquet(target)
    return target
