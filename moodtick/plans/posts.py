"""Jobs over landed post files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtick.functions.lexicon import lexicon_score, sign_label
from moodtick.operators import engagement, posts as post_ops, sentiment as sentiment_ops
from moodtick.plans import sql_parts as q
from moodtick.session import new_work_dir, use_utc
from moodtick.sinks import score_store
from moodtick.sinks.quarantine import write_quarantine
from moodtick.sources import landed
from moodtick.sources.tables import read_table


def valid_posts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return landed.scan_posts(read_table(spark, folder, "post_files"))


def scan_posts_json(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed posts with the ingest hour from the key; corrupt files are
    written to a quarantine table (by ingest hour) with their key and raw text."""
    use_utc(spark)
    files = read_table(spark, folder, "post_files")
    write_quarantine(landed.post_quarantine(files), f"{new_work_dir(spark, 'post-quarantine')}")
    return landed.scan_posts(files)


def post_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return landed.post_quarantine(read_table(spark, folder, "post_files"))


SCAN_POSTS_JSON_SQL = f"""SELECT file_key, landed_at, id, title, text, subreddit, timestamp, upvotes, num_comments,
       ts_hour FROM {q.VALID_POSTS}"""


def normalize_post_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per observation: parsed creation time and its UTC hour (NULL when unparseable)."""
    return post_ops.normalize_post_time(valid_posts(spark, folder))


NORMALIZE_POST_TIME_SQL = f"""SELECT file_key, id, {q.iso_time('timestamp')} AS event_ts,
       date_trunc('hour', {q.iso_time('timestamp')}) AS event_hour FROM {q.VALID_POSTS}"""


def infer_coin(spark: SparkSession, folder: str) -> DataFrame:
    """The coin each post names, by forum or by a space-delimited alias."""
    return post_ops.tag_coin(valid_posts(spark, folder).select("file_key", "id", "subreddit", "title", "text")) \
        .select("file_key", "id", "coin")


INFER_COIN_SQL = f"SELECT file_key, id, {q.infer_coin()} AS coin FROM {q.VALID_POSTS}"


def score_sentiment_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in model label and score of each post body."""
    score = lexicon_score("text")
    return valid_posts(spark, folder).select("file_key", sign_label(score).alias("sentiment_label"),
                                             score.alias("sentiment_score"))


SCORE_SENTIMENT_LEXICON_SQL = f"""SELECT file_key, {q.sign_label(q.lexicon_score())} AS sentiment_label,
       {q.lexicon_score()} AS sentiment_score FROM {q.VALID_POSTS}"""


def score_sentiment(spark: SparkSession, folder: str,
                    factory: sentiment_ops.ModelFactory = sentiment_ops.lexicon_model) -> DataFrame:
    """Each post body scored by a pretrained classifier on executors (first 512
    characters, lower-case label, confidence signed by label).

    ``factory`` builds the model once per task; the default is the word-list
    stand-in in classifier form, since no model weights ship with the library.
    """
    scorer = sentiment_ops.model_scorer(factory)
    return post_ops.score_posts(valid_posts(spark, folder).select("file_key", "id", "text"), scorer).drop("text")


def score_new_texts(spark: SparkSession, folder: str, store: str | None = None, version: str = "lexicon") -> DataFrame:
    """Scores each distinct text of all hours once and returns the score store.

    With the ``store`` of an earlier run, only texts that it lacks are scored.
    """
    store = store or new_work_dir(spark, "scores")
    score_store.add_texts(valid_posts(spark, folder), store, version)
    return score_store.read_scores(spark, store, version)


SCORE_NEW_TEXTS_SQL = f"""SELECT left(text, 512) AS input_text, {q.sign_label(q.lexicon_score('any_value(text)'))} AS sentiment_label,
       {q.lexicon_score('any_value(text)')} AS sentiment_score, min(ts_hour) AS first_hour, count(*)::BIGINT AS post_count
  FROM {q.VALID_POSTS} WHERE trim(text, '{q.WHITE_SPACE}') <> '' GROUP BY ALL"""


def enrich_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One reusable row per landed post: hours, coin tag and stand-in sentiment."""
    return post_ops.enrich_posts(valid_posts(spark, folder))


ENRICH_POSTS_SQL = f"""SELECT file_key, id, subreddit, upvotes, ts_hour,
       date_trunc('hour', {q.iso_time('timestamp')}) AS event_hour, {q.infer_coin()} AS coin,
       {q.sign_label(q.lexicon_score())} AS sentiment_label, {q.lexicon_score()} AS sentiment_score
  FROM {q.VALID_POSTS}"""


def sentiment_by_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin and ingest hour: post, positive and negative counts, mean score, label."""
    return sentiment_ops.sentiment_by_coin(valid_posts(spark, folder))


SENTIMENT_BY_COIN_SQL = f"""SELECT coin, ts_hour, post_count, positive_count, negative_count, sentiment_score,
       sentiment_label FROM {q.SENTIMENT_GROUPS}"""


def forum_sentiment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per coin, ingest hour and forum: the forum's posts, mean score and label, its
    share of the coin-hour's posts and its part of the coin-hour mean sentiment."""
    return sentiment_ops.sentiment_by_forum(valid_posts(spark, folder))


FORUM_SENTIMENT_BY_HOUR_SQL = f"""WITH g AS (
  SELECT coin, ts_hour, subreddit, count(*)::BIGINT AS post_count,
         count(*) FILTER (WHERE score > 0)::BIGINT AS positive_count,
         count(*) FILTER (WHERE score < 0)::BIGINT AS negative_count, sum(score) AS score_sum, {q.mean_label('score')} AS label
    FROM (SELECT ts_hour, subreddit, {q.infer_coin()} AS coin, {q.lexicon_score()} AS score FROM {q.VALID_POSTS})
   WHERE coin IS NOT NULL GROUP BY coin, ts_hour, subreddit)
SELECT coin, ts_hour, subreddit, post_count, positive_count, negative_count, score_sum / post_count AS sentiment_score,
       label AS sentiment_label,
       sum(post_count) OVER (PARTITION BY coin, ts_hour)::BIGINT AS coin_hour_posts,
       post_count / sum(post_count) OVER (PARTITION BY coin, ts_hour) AS post_share,
       score_sum / sum(post_count) OVER (PARTITION BY coin, ts_hour) AS score_contribution
  FROM g"""


def sentiment_by_coin_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """As sentiment_by_coin, each post once per hour by its latest observation."""
    return sentiment_ops.sentiment_by_coin_dedup(valid_posts(spark, folder))


SENTIMENT_BY_COIN_DEDUP_SQL = f"""WITH latest AS (
  SELECT ts_hour, id, arg_max(struct_pack(title := title, text := text, subreddit := subreddit),
                              struct_pack(l := landed_at, k := file_key)) AS r
    FROM {q.VALID_POSTS} WHERE id IS NOT NULL GROUP BY ts_hour, id),
scored AS (
  SELECT ts_hour, {q.infer_coin('r.subreddit', 'r.title', 'r.text')} AS coin,
         {q.lexicon_score('r.text')} AS score FROM latest)
SELECT coin, ts_hour, count(*)::BIGINT AS post_count, count(*) FILTER (WHERE score > 0)::BIGINT AS positive_count,
       count(*) FILTER (WHERE score < 0)::BIGINT AS negative_count, avg(score) AS sentiment_score,
       {q.mean_label('score')} AS sentiment_label
  FROM scored WHERE coin IS NOT NULL GROUP BY coin, ts_hour"""


def latest_post_observation(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id: observation count, first/last landing and latest fields."""
    return post_ops.latest_post_observation(valid_posts(spark, folder))


LATEST_POST_OBSERVATION_SQL = f"""SELECT id, count(*)::BIGINT AS observation_count, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, r.file_key, r.title, r.text, r.subreddit, r.timestamp, r.upvotes,
       r.num_comments
  FROM (SELECT *, arg_max(struct_pack(file_key := file_key, title := title, text := text, subreddit := subreddit,
                                      timestamp := timestamp, upvotes := upvotes, num_comments := num_comments),
                          struct_pack(l := landed_at, k := file_key)) OVER (PARTITION BY id) AS r
          FROM {q.VALID_POSTS} WHERE id IS NOT NULL)
 GROUP BY id, r"""


def subreddit_coin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observations and distinct posts per (forum, tagged coin)."""
    return post_ops.subreddit_coin_counts(valid_posts(spark, folder))


SUBREDDIT_COIN_COUNTS_SQL = f"""SELECT subreddit, {q.infer_coin()} AS coin, count(*)::BIGINT AS post_rows,
       count(DISTINCT id)::BIGINT AS distinct_posts FROM {q.VALID_POSTS} GROUP BY ALL"""


def approx_distinct_posts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact observations and estimated distinct posts per (coin, ingest hour)."""
    return post_ops.approx_distinct_posts_hourly(valid_posts(spark, folder))


def approx_upvote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per forum: valid count and approximate p50, p90, p99 of upvotes."""
    return engagement.upvote_quantiles(valid_posts(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Prints the landed post schema and returns the first n rows by file key."""
    use_utc(spark)
    files = read_table(spark, folder, "post_files")
    print(files.schema.treeString())
    return files.orderBy("file_key").limit(n)


PREVIEW_ROWS_SQL = "SELECT * FROM post_files ORDER BY file_key LIMIT 5"

