"""Delivering storage notices until their hour can run.

A notice whose hour has a run under way, or that names no usable file, is delivered again after a
wait and set aside after its last delivery.  The table ``output`` keeps, batch by batch, the
messages that are settled and those that wait; a replayed batch replaces its own rows.  What a
delivery finds depends on its time and the run ledger only, so batch sizes and restarts change
nothing.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodtick.functions.hours import format_hour_path
from moodtick.sources import notices
from moodtick.streaming.io import read_batches, start, write_batch

# Seconds after a message was sent at which it is delivered: a message becomes visible again after
# 330 seconds and is received three times at most.
DELIVERIES = (0, 330, 660)
MESSAGES = "message_id string, sent_at timestamp, body string"
SETTLED = f"{MESSAGES}, deliveries long, settled_at timestamp, outcome string, hours array<string>"


def first_copies(messages: DataFrame) -> DataFrame:
    """Each message once, by its first copy."""
    return (messages.groupBy("message_id").agg(F.min(F.struct("sent_at", "body")).alias("_m"))
            .select("message_id", "_m.sent_at", "_m.body"))


def outcomes(messages: DataFrame, job_runs: DataFrame, now: Column | None = None) -> DataFrame:
    """What became of ``messages`` (unique by message_id) by ``now`` (None: after all deliveries).

    A delivery succeeds if the message names a file in an hour folder and no run of its hours is
    under way.  ``outcome`` is 'planned', or after the last delivery 'run_active' or 'unusable', or
    NULL while a delivery is still due.  ``hours`` are the hours named by a message.
    """
    records = notices.notice_records(messages).where(F.col("ts_hour").isNotNull())
    named = records.select("message_id", "sent_at", format_hour_path("ts_hour").alias("name")).distinct()
    tries = named.select("*", F.posexplode(F.array(*(F.col("sent_at") + F.expr(f"INTERVAL {s} SECONDS") for s in DELIVERIES))).alias("_try", "_at"))
    # A run leaves its mark on the deliveries within its time, so a busy hour's messages are not multiplied.
    runs = job_runs.select("name", "created_at", "updated_at")
    under_way = (F.col("created_at") <= F.col("_at")) & (F.col("updated_at").isNull() | (F.col("updated_at") > F.col("_at")))
    blocked = (tries.join(runs, "name").where(under_way).groupBy("message_id").agg(F.collect_set("_try").alias("_blocked")))
    hours = named.groupBy("message_id").agg(F.array_sort(F.collect_set("name")).alias("hours"))
    free = F.array_except(F.array(*map(F.lit, range(len(DELIVERIES)))), F.coalesce("_blocked", F.array().cast("array<int>")))
    last = len(DELIVERIES) - 1
    succeeds = F.when(F.col("hours").isNotNull(), F.array_min(free))
    final = F.col("sent_at") + F.make_dt_interval(secs=F.element_at(F.array(*map(F.lit, DELIVERIES)), F.coalesce("_success", F.lit(last)) + 1))
    outcome = (F.when(F.col("_success").isNotNull(), "planned").when(F.col("hours").isNull(), "unusable").otherwise("run_active"))
    return (messages.join(hours, "message_id", "left").join(blocked, "message_id", "left")
            .withColumn("_success", succeeds).withColumn("settled_at", final)
            .select("message_id", "sent_at", "body", (F.coalesce("_success", F.lit(last)) + 1).cast("long").alias("deliveries"), "settled_at",
                    (outcome if now is None else F.when(F.col("settled_at") <= now, outcome)).alias("outcome"), "hours"))


def _waiting(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """Messages that waited after the last batch (before batch ``before``)."""
    kept = read_batches(spark, f"{output}/waiting", spark.createDataFrame([], MESSAGES).schema)
    kept = kept if before is None else kept.where(F.col("batch_id") < before)
    newest = kept.agg(F.max("batch_id")).first()[0]
    return kept.where(F.col("batch_id") == newest).where(F.col("message_id").isNotNull()).select("message_id", "sent_at", "body")


def _settled(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/settled", spark.createDataFrame([], SETTLED).schema)


def retry_notices(notices_stream: DataFrame, job_runs: Callable[[], DataFrame], output: str, checkpoint: str,
                  repaired: Callable[[], DataFrame] | None = None, **trigger) -> StreamingQuery:
    """Settles notices as their deliveries fall due by the stream's clock, the latest send time seen.

    ``job_runs`` reads the run ledger, anew in each batch.  ``repaired`` reads messages
    (message_id, sent_at, body) that were set aside and have been put right; each is let in once
    more for every new send time.  ``message_outcomes`` reads the result.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        settled = _settled(spark, output).where(F.col("batch_id") < batch_id)
        waiting = _waiting(spark, output, batch_id)
        known = settled.select("message_id").union(waiting.select("message_id")).distinct()
        due = waiting.unionByName(first_copies(batch).join(known, "message_id", "left_anti"))
        if repaired is not None:
            failed = settled.groupBy("message_id").agg(F.max_by("outcome", "sent_at").alias("_outcome"), F.max("sent_at").alias("_sent"))
            back = first_copies(repaired()).join(failed.where("_outcome <> 'planned'"), "message_id").where("sent_at > _sent")
            due = due.unionByName(back.join(waiting, "message_id", "left_anti").select("message_id", "sent_at", "body"))
        clock = due.agg(F.max("sent_at").cast("string")).first()[0]
        found = outcomes(due, job_runs(), F.lit(clock).cast("timestamp")).persist()
        write_batch(found.where("outcome IS NOT NULL"), f"{output}/settled", batch_id)
        left = found.where("outcome IS NULL").select("message_id", "sent_at", "body")
        # A row without a message marks that the batch was there even if none waits.
        write_batch(left.unionByName(spark.createDataFrame([(None, None, None)], MESSAGES)), f"{output}/waiting", batch_id)
        found.unpersist()

    return start(notices_stream, checkpoint, handle, **trigger)


def message_outcomes(spark: SparkSession, output: str, job_runs: DataFrame) -> DataFrame:
    """One row for each message seen so far, as it is once all its deliveries have taken place.

    Failed messages come with their body, to be repaired.
    """
    rest = outcomes(_waiting(spark, output), job_runs)
    rows = _settled(spark, output).drop("batch_id").unionByName(rest)
    values = [name for name in rows.columns if name != "message_id"]
    return rows.groupBy("message_id").agg(F.max_by(F.struct(*values), "sent_at").alias("_m")).select("message_id", "_m.*")


def planned_hours(found: DataFrame) -> DataFrame:
    """The hours (job_name) that settled messages ask to run, each once."""
    return found.where("outcome = 'planned'").select(F.explode("hours").alias("job_name")).distinct()
