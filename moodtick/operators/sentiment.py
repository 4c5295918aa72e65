"""Sentiment aggregation per coin and hour, and the pluggable pretrained model."""

from __future__ import annotations

import functools
import importlib
import json
from typing import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick import schemas
from moodtick.functions.coins import names_a_coin
from moodtick.functions.hours import hour_of
from moodtick.functions.lexicon import NEGATIVE_WORDS, POSITIVE_WORDS
from moodtick.operators.listings import union_feeds
from moodtick.operators.posts import (Scorer, adapt_feed, lexicon_scorer, once_per_post, score_posts, tag_coin,
                                     tagged_scored_posts)
from moodtick.session import ship_library

# A group whose mean score reaches a fifth (or minus a fifth) is labelled positive (negative).
LABEL_FIFTHS = 5
# Scores are fractions of word counts.  In parts of 1/SCORE_PARTS, the least common multiple of 1 to
# 36, every fraction with a denominator up to 36 is a whole number, so sums of any length are exact.
# Other scores, such as a classifier's confidence, are rounded to the nearest part.
SCORE_PARTS = 144_403_552_893_600
# Only this many leading characters of a body are given to a model.
MODEL_MAX_CHARS = 512
# Text made only of white space, as Python's str.strip() sees it.
BLANK_REGEX = r"(?U)\A[\s\x1c-\x1f]*\z"


def score_parts(score: Column | str) -> Column:
    """A score between -1 and 1 in whole parts of 1/SCORE_PARTS."""
    return F.round((F.col(score) if isinstance(score, str) else score) * SCORE_PARTS).cast("decimal(18,0)")


def label_of_parts(parts: Column | str, scores: Column | str) -> Column:
    """'positive' if the mean of that many ``scores``, which have ``parts`` in sum, is at least 0.2,
    'negative' if it is at most -0.2, else (without scores too) 'neutral'."""
    fifths = (F.col(parts) if isinstance(parts, str) else parts) * LABEL_FIFTHS
    whole = (F.col(scores) if isinstance(scores, str) else scores).cast("decimal(19,0)") * F.lit(SCORE_PARTS)
    return F.when(fifths >= whole, F.lit("positive")).when(fifths <= -whole, F.lit("negative")).otherwise(F.lit("neutral"))


def mean_label(score: Column | str = "sentiment_score") -> Column:
    """Aggregate: the label of the exact mean of a group's scores; NULL scores do not count."""
    score = F.col(score) if isinstance(score, str) else score
    return F.when(F.count(score) > 0, label_of_parts(F.sum(score_parts(score)), F.count(score))).otherwise(F.lit("neutral"))


def aggregate_sentiment(scored: DataFrame) -> DataFrame:
    """Per (coin, ts_hour) of tagged, scored posts: counts, mean score and label.

    Partial aggregation before the shuffle absorbs the skew of having few coins.
    """
    return (scored.groupBy("coin", "ts_hour")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.count_if(F.col("sentiment_label") == "positive").alias("positive_count"),
                 F.count_if(F.col("sentiment_label") == "negative").alias("negative_count"),
                 F.avg("sentiment_score").alias("sentiment_score"), mean_label().alias("sentiment_label")))


def sentiment_by_coin(posts: DataFrame, hour_col: str = "ts_hour", scorer: Scorer = lexicon_scorer) -> DataFrame:
    """Sentiment per coin and hour over every tagged observation, repeats included."""
    return aggregate_sentiment(tagged_scored_posts(posts, hour_col, scorer))


def sentiment_by_coin_dedup(posts: DataFrame, scorer: Scorer = lexicon_scorer) -> DataFrame:
    """As ``sentiment_by_coin``, counting each post id once per ingest hour by its
    latest observation in that hour."""
    return aggregate_sentiment(once_per_post(posts, "ts_hour", scorer=scorer))


def sentiment_of_feeds(*feeds: DataFrame, scorer: Scorer = lexicon_scorer) -> DataFrame:
    """Per coin and event hour over the posts of all ``feeds``, whose columns may differ
    (``adapt_feed``); repeats count, posts without a coin or a valid time do not."""
    posts = union_feeds(*(adapt_feed(feed, scorer) for feed in feeds))
    tagged = tag_coin(posts.where(names_a_coin() & F.col("event_ts").isNotNull()))
    return (aggregate_sentiment(tagged.withColumn("ts_hour", hour_of("event_ts")))
            .withColumnRenamed("ts_hour", "event_hour"))


def sentiment_by_forum(posts: DataFrame, hour_col: str = "ts_hour", scorer: Scorer = lexicon_scorer) -> DataFrame:
    """Per (coin, hour, forum) of tagged observations: counts, mean score and label,
    plus the forum's share of the coin-hour's posts and its contribution to the
    coin-hour mean (contributions of all forums add up to that mean).

    Rows are pre-aggregated before the shuffle, so a forum or coin holding a
    large share of all posts never reaches one task as raw rows; the window that
    forms the shares runs over the aggregated rows only (one per forum).
    """
    tagged = (tag_coin(posts.select(F.col(hour_col).alias("ts_hour"), "subreddit", "title", "text")
                       .where(names_a_coin()))
              .select("ts_hour", "subreddit", "coin", "text"))
    per_forum = (score_posts(tagged, scorer).groupBy("coin", "ts_hour", "subreddit")
                 .agg(F.count(F.lit(1)).alias("post_count"),
                      F.count_if(F.col("sentiment_label") == "positive").alias("positive_count"),
                      F.count_if(F.col("sentiment_label") == "negative").alias("negative_count"),
                      F.sum("sentiment_score").alias("_score_sum"), mean_label().alias("sentiment_label")))
    coin_hour = Window.partitionBy("coin", "ts_hour")
    coin_hour_posts = F.sum("post_count").over(coin_hour)
    return (per_forum
            .withColumn("sentiment_score", F.col("_score_sum") / F.col("post_count"))
            .withColumn("coin_hour_posts", coin_hour_posts)
            .withColumn("post_share", F.col("post_count") / F.col("coin_hour_posts"))
            .withColumn("score_contribution", F.col("_score_sum") / F.col("coin_hour_posts"))
            .select("coin", "ts_hour", "subreddit", "post_count", "positive_count", "negative_count",
                    "sentiment_score", "sentiment_label", "coin_hour_posts", "post_share", "score_contribution"))


# ---------------------------------------------------------------------------
# Pretrained classifier: distributed inference through an iterator pandas UDF.
# ---------------------------------------------------------------------------

# A model factory returns a function from a list of texts to (label, confidence) pairs.
ModelFactory = Callable[[], Callable[[list[str]], Iterable[tuple[str, float]]]]


def lexicon_model(positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> Callable[[list[str]], list[tuple[str, float]]]:
    """The stand-in word-list model in classifier form: label and confidence."""
    import re

    pos, neg = set(positive), set(negative)

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        out = []
        for t in texts:
            tokens = re.split("[^a-z]+", t.lower())
            p = sum(1 for w in tokens if w in pos)
            n = sum(1 for w in tokens if w in neg)
            if p == n:
                out.append(("NEUTRAL", 1.0))
            else:
                out.append(("POSITIVE" if p > n else "NEGATIVE", abs(p - n) / (p + n)))
        return out

    return predict


def save_classifier(spark: SparkSession, path: str, factory: str, **arguments) -> None:
    """Describes a classifier in the folder ``path``: the factory as 'module:function'
    and the keyword arguments to build it with (plain JSON values, such as where its weights are)."""
    text = json.dumps({"factory": factory, "arguments": arguments})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_classifier(spark: SparkSession, path: str) -> ModelFactory:
    """The model factory described in the folder ``path`` (see ``save_classifier``).

    The factory is imported and run, so load only folders that you trust.
    """
    described = json.loads(spark.read.text(path, wholetext=True).first()[0])
    module, function = described["factory"].split(":")
    return functools.partial(getattr(importlib.import_module(module), function), **described["arguments"])


def compare_scorers(posts: DataFrame, current: Scorer, candidate: Scorer) -> DataFrame:
    """Per (coin, ts_hour) of tagged observations: how many posts two scorers label
    differently, both mean scores and labels, and whether the hour's label changes."""
    tagged = tag_coin(posts.select("ts_hour", "subreddit", "title", "text").where(names_a_coin())).select("coin", "ts_hour", "text")
    old = score_posts(tagged, current).withColumnsRenamed({"sentiment_label": "_old_label", "sentiment_score": "_old_score"})
    return (score_posts(old, candidate).groupBy("coin", "ts_hour")
            .agg(F.count(F.lit(1)).alias("post_count"),
                 F.count_if(F.col("_old_label") != F.col("sentiment_label")).alias("changed_posts"),
                 F.avg("_old_score").alias("current_score"), F.avg("sentiment_score").alias("candidate_score"),
                 mean_label("_old_score").alias("current_label"), mean_label().alias("candidate_label"))
            .withColumn("label_changed", F.col("current_label") != F.col("candidate_label")))


def model_scorer(factory: ModelFactory = lexicon_model, max_chars: int = MODEL_MAX_CHARS,
                 batch_size: int = 256) -> Scorer:
    """A scorer that runs a pretrained classifier on executors.

    The model is built once per task.  NULL and white-space-only bodies are
    (neutral, 0.0) and never reach the model; others are cut to ``max_chars``
    characters on the JVM side before crossing to Python.  The label is
    lower-cased and the confidence signed by it; any label other than positive
    or negative scores 0.0.  The model is given at most ``batch_size`` texts at a time.
    """

    ship_library()

    @F.pandas_udf(schemas.SENTIMENT)
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = factory()
        for texts in batches:
            labels = ["neutral"] * len(texts)
            scores = [0.0] * len(texts)
            present = [i for i, t in enumerate(texts) if isinstance(t, str) and t.strip()]
            if present:
                found = (pair for start in range(0, len(present), batch_size)
                         for pair in predict([texts.iloc[i] for i in present[start:start + batch_size]]))
                for i, (label, conf) in zip(present, found):
                    label = str(label).lower()
                    labels[i] = label
                    scores[i] = float(conf) if label == "positive" else -float(conf) if label == "negative" else 0.0
            yield pd.DataFrame({"sentiment_label": labels, "sentiment_score": scores})

    def scorer(text: Column) -> Column:
        blank = text.isNull() | text.rlike(BLANK_REGEX)
        return classify(F.when(~blank, F.substring(text, 1, max_chars)))

    return scorer
