"""Sentiment scores kept by text, so that a classifier never reads the same text twice.

A poll lands the same post again and again, and many posts share a body.  The store keeps one score
per classifier input and model version.  Each run of any hours adds one folder
``version=<v>/run=<n>`` with the scores of texts it met for the first time (``scores``) and how many
posts of each hour had which text (``uses``).  A rerun of an hour scores nothing and replaces the
hour's counts.  Scores are rows of their own, so those of a run that broke off stay and are not
computed again; its counts are left out until the run is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.operators.posts import Scorer, lexicon_scorer, score_posts
from moodtick.operators.sentiment import BLANK_REGEX, MODEL_MAX_CHARS
from moodtick.sinks import fs

SCORES = "run long, text_key string, text string, sentiment_label string, sentiment_score double, first_hour timestamp"
USES = "run long, text_key string, ts_hour timestamp, posts long"


def classifier_input(text: Column | str = "text") -> Column:
    """What a classifier reads of a body: its first characters; NULL when the whole body is blank."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(~text.rlike(BLANK_REGEX), F.substring(text, 1, MODEL_MAX_CHARS))


def _folder(store: str, version: str) -> str:
    return f"{store.rstrip('/')}/version={version}"


def _read(spark: SparkSession, store: str, version: str, part: str, schema: str) -> DataFrame:
    folder = _folder(store, version)
    paths = [p.removesuffix("/_SUCCESS") for p in fs.glob(spark, f"{folder}/run=*/{part}/_SUCCESS")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)


def add_texts(posts: DataFrame, store: str, version: str, scorer: Scorer = lexicon_scorer) -> int:
    """Scores the texts of ``posts`` (ts_hour, text) that this version has never scored; returns how many.

    ``posts`` holds whole ingest hours, any number of them.  A text new in several hours is scored
    in the first.  Texts compare exactly; the store is searched by their SHA-256, so its texts are
    not read.
    """
    spark = posts.sparkSession
    earlier = [int(p.rsplit("=", 1)[1]) for p in fs.glob(spark, f"{_folder(store, version)}/run=*")]
    run = f"{_folder(store, version)}/run={max(earlier, default=0) + 1}"
    texts = posts.select("ts_hour", classifier_input().alias("text")).where(F.col("text").isNotNull())
    keyed = texts.withColumn("text_key", F.sha2("text", 256))
    known = _read(spark, store, version, "scores", SCORES).select("text_key")
    # Distinct texts are found before the classifier runs, also within an hour.
    fresh = (keyed.groupBy("text_key").agg(F.first("text").alias("text"), F.min("ts_hour").alias("first_hour"))
             .join(known, "text_key", "left_anti"))
    score_posts(fresh, scorer).select("text_key", "text", "sentiment_label", "sentiment_score", "first_hour").write.parquet(f"{run}/scores")
    keyed.groupBy("text_key", "ts_hour").agg(F.count(F.lit(1)).alias("posts")).write.parquet(f"{run}/uses")
    return spark.read.parquet(f"{run}/scores").count()


def read_scores(spark: SparkSession, store: str, version: str) -> DataFrame:
    """One row per text: its score, the hour it was scored in and the number of posts with it."""
    uses = _read(spark, store, version, "uses", USES)
    latest = uses.groupBy("ts_hour").agg(F.max("run").alias("run"))
    current = uses.join(latest.withColumnRenamed("ts_hour", "_hour"), F.col("ts_hour").eqNullSafe(F.col("_hour")) & (uses["run"] == latest["run"]))
    counts = current.groupBy("text_key").agg(F.sum("posts").alias("post_count"))
    return (_read(spark, store, version, "scores", SCORES).join(counts, "text_key", "left")
            .select(F.col("text").alias("input_text"), "sentiment_label", "sentiment_score", "first_hour",
                    F.coalesce("post_count", F.lit(0)).alias("post_count")))


def texts_scored(spark: SparkSession, store: str, version: str) -> DataFrame:
    """How many texts each run gave to the classifier; runs that met no new text have no row."""
    return _read(spark, store, version, "scores", SCORES).groupBy("run").agg(F.count(F.lit(1)).alias("texts"))


def score_from_store(posts: DataFrame, store: str, version: str) -> DataFrame:
    """``posts`` (text and any other columns) with the stored label and score of each; blank bodies are
    neutral with 0.0, and texts that were never scored have NULLs."""
    known = _read(posts.sparkSession, store, version, "scores", SCORES).select("text_key", "sentiment_label", "sentiment_score")
    blank = F.col("_input").isNull()
    return (posts.withColumn("_input", classifier_input()).withColumn("text_key", F.sha2("_input", 256))
            .join(known, "text_key", "left")
            .select(*posts.columns, F.when(blank, "neutral").otherwise(F.col("sentiment_label")).alias("sentiment_label"),
                    F.when(blank, 0.0).otherwise(F.col("sentiment_score")).alias("sentiment_score")))
