"""Hours that close: an hour's sentiment is published once no post of it has landed for a while.

Late posts reopen an hour, which is then published again as its next revision.  Each (coin, hour)
keeps its totals and one timer in keyed state, so neither batch sizes nor restarts change what is
published.
"""

from __future__ import annotations

import math
from decimal import Decimal
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from moodtick.functions.coins import names_a_coin
from moodtick.functions.hours import hour_of, parse_iso_time
from moodtick.operators.posts import score_posts, tag_coin
from moodtick.operators.sentiment import label_of_parts, score_parts
from moodtick.session import ship_library
from moodtick.sources import landed
from moodtick.streaming.io import start, write_batch

KEY = ["coin", "event_hour"]
BURSTS = "coin string, event_hour timestamp, first long, last long, posts long, score double, parts long"
TOTALS = "last long, posts long, score double, parts decimal(38,0), revision long, timer long"
REVISIONS = "coin string, event_hour timestamp, revision long, final_at long, posts long, score double, parts decimal(38,0)"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# The parts of this many scores add up to less than 2**63.
BURST_ROWS = 50_000
# The key of a landed row without a post that only moves the stream's clock on.
END_KEY = "raw/reddit/cryptocurrency/9999/12/31/23/end-of-input.json.gz"


class Closing(StatefulProcessor):
    """Publishes a group's totals when nothing has landed for ``quiet`` microseconds.

    A row of input is a burst: posts that landed less than ``quiet`` apart.
    """

    def __init__(self, quiet: int):
        self.quiet = quiet

    def init(self, handle) -> None:
        self.handle = handle
        self.totals = handle.getValueState("totals", TOTALS)

    def published(self, key, last, posts, score, parts, revision) -> Row:
        return Row(coin=key[0], event_hour=key[1], revision=revision, final_at=last + self.quiet, posts=posts, score=score, parts=parts)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        last, posts, score, parts, revision, timer = self.totals.get() or (0, 0, 0.0, Decimal(0), 0, 0)
        if timer:
            self.handle.deleteTimer(timer)
        is_open = timer > 0
        for burst in sorted(rows, key=lambda row: row["first"]):
            if not is_open or burst["first"] >= last + self.quiet:
                if is_open:
                    yield self.published(key, last, posts, score, parts, revision)
                revision += 1
                is_open = True
            last = max(last, burst["last"])
            posts, score, parts = posts + burst["posts"], score + burst["score"], parts + burst["parts"]
        timer = math.ceil((last + self.quiet) / 1000)
        self.handle.registerTimer(timer)
        self.totals.update((last, posts, score, parts, revision, timer))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last, posts, score, parts, revision, _ = self.totals.get()
        self.totals.update((last, posts, score, parts, revision, 0))
        yield self.published(key, last, posts, score, parts, revision)


def bursts(scored: DataFrame, quiet: int) -> DataFrame:
    """Posts (coin, event_hour, at, score, parts) of a group that landed less than ``quiet`` apart, as one row.

    Rows are combined where they are read, so an hour that holds many of all posts reaches its
    state in few rows.
    """
    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["coin"].notna()]
            for begin in range(0, len(batch), BURST_ROWS):
                rows = batch.iloc[begin:begin + BURST_ROWS].sort_values([*KEY, "at"])
                own = rows[KEY].ne(rows[KEY].shift()).any(axis=1) | (rows["at"].diff() >= quiet)
                yield rows.groupby(own.cumsum()).agg(
                    coin=("coin", "first"), event_hour=("event_hour", "first"), first=("at", "min"), last=("at", "max"),
                    posts=("at", "size"), score=("score", "sum"), parts=("parts", "sum"))

    return scored.mapInPandas(combine, BURSTS)


def final_hours(posts_stream: DataFrame, output: str, checkpoint: str, quiet: str = "1 hour", disorder: str = "10 minutes",
                **trigger) -> StreamingQuery:
    """Writes the revisions of every (coin, event hour) to the batch-keyed table ``output``.

    An hour is final once none of its tagged posts has landed for ``quiet``; a post that lands
    exactly then, or later, reopens it.  The stream's clock is the latest landing time less
    ``disorder``, by which files may arrive out of order.  Groups stay open until the clock has
    passed them; ``end_of_input`` makes a row that closes all.
    """
    ship_library()
    micros = int(pd.Timedelta(quiet).total_seconds() * 1_000_000)
    posts = landed.scan_posts(posts_stream.withWatermark("landed_at", disorder))
    # Spark applies these conditions before it reads the clock, so they let the end of the input pass.
    wanted = (names_a_coin() & F.col("event_hour").isNotNull()) | (F.col("file_key") == END_KEY)
    timed = posts.select("file_key", "subreddit", "title", "text", F.unix_micros("landed_at").alias("at"), hour_of(parse_iso_time("timestamp")).alias("event_hour"))
    tagged = tag_coin(timed.where(wanted)).select(*KEY, "at", "text")
    scored = score_posts(tagged).select(*KEY, "at", F.col("sentiment_score").alias("score"), score_parts("sentiment_score").cast("long").alias("parts"))
    revisions = (bursts(scored, micros).groupBy(*KEY)
                 .transformWithState(Closing(micros), REVISIONS, "Append", "EventTime"))
    named = revisions.select(*KEY, "revision", F.timestamp_micros("final_at").alias("final_at"), F.col("posts").alias("post_count"),
                             (F.col("score") / F.col("posts")).alias("sentiment_score"), label_of_parts("parts", "posts").alias("sentiment_label"))
    conf = posts_stream.sparkSession.conf
    before = conf.get("spark.sql.streaming.stateStore.providerClass")
    conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)  # a query keeps the settings it starts with
    try:
        return start(named, checkpoint, lambda batch, number: write_batch(batch, output, number), **trigger)
    finally:
        conf.set("spark.sql.streaming.stateStore.providerClass", before)


def end_of_input(landed_posts: DataFrame, quiet: str = "1 hour", disorder: str = "10 minutes") -> DataFrame:
    """One landed row without a post, late enough to close every hour of ``landed_posts`` when it is read."""
    wait = pd.Timedelta(quiet) + pd.Timedelta(disorder) + pd.Timedelta(seconds=1)
    late = F.max("landed_at") + F.expr(f"INTERVAL {int(wait.total_seconds())} SECONDS")
    names = landed_posts.columns
    row = landed_posts.agg(late.alias("landed_at")).withColumn("file_key", F.lit(END_KEY))
    return row.select(*(F.col(name) if name in row.columns else F.lit(None).cast(landed_posts.schema[name].dataType).alias(name) for name in names))
