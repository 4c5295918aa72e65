"""Column rules and operators on small rows built here, including odd ones."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from moodtick.functions.coins import COIN_ALIASES, coin_display, infer_coin, names_a_coin
from moodtick.functions.hours import epoch_to_iso, hour_from_key, parse_iso_time
from moodtick.functions.lexicon import lexicon_score, sign_label
from moodtick.functions.numbers import to_double, to_store_decimal, to_whole
from moodtick.operators import dashboard, engagement, prices, sentiment


def tag(spark, rows):
    df = spark.createDataFrame(rows, "subreddit string, title string, text string")
    return [r[0] for r in df.select(infer_coin()).collect()]


def test_infer_coin_priority_and_delimiters(spark):
    rows = [("ethereum", "btc dips", None), ("Bitcoin", "eth", None), ("dogecoin", "sol", None),
            ("other", "$btc", None), ("other", "btc,", None), ("other", "method", None), (None, None, None),
            ("other", "₿", None), ("other", "x", "btc\nnext"), ("other", "BTC", "up"), ("other", "bitcoins", None),
            ("other", "ｂｔｃ", None), ("Cardano", None, None)]
    assert tag(spark, rows) == ["bitcoin", "bitcoin", "solana", None, None, None, None, "bitcoin", None, "bitcoin",
                                None, None, "cardano"]


def plain_rule(subreddit, title, text):
    s = (subreddit or "").lower()
    t = " " + f"{title or ''} {text or ''}".lower() + " "
    for coin, aliases in COIN_ALIASES:
        if s == coin or any(f" {a} " in t for a in aliases):
            return coin
    return None


words = st.sampled_from(["btc", "eth", "sol", "ada", "doge", "ether", "$btc", "btc,", "x", "Bitcoin", "SOL", "\n",
                         "\t", "cardano", "solana", "₿", ""])
text = st.lists(words, max_size=6).map(" ".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["bitcoin", "Ethereum", "solana", "other", None]), text, text),
                min_size=1, max_size=20))
def test_infer_coin_matches_plain_rule(spark, rows):
    assert tag(spark, rows) == [plain_rule(*r) for r in rows]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["bitcoin", "Ethereum", "solana", "other", None, "CARDANO"]), text, text),
                min_size=1, max_size=20))
def test_coin_test_agrees_with_tag(spark, rows):
    df = spark.createDataFrame(rows, "subreddit string, title string, text string")
    got = [r[0] for r in df.select(names_a_coin()).collect()]
    assert got == [plain_rule(*r) is not None for r in rows]


def score(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [(r[0], r[1]) for r in df.select(sign_label(lexicon_score("text")), lexicon_score("text")).collect()]


def test_lexicon_scores(spark):
    texts = [None, "", " \t\n", "Bullish RALLY crash", "bearish scam", "bullish" + " x" * 300 + " crash",
             "bullishly crash", "rally,crash!gains"]
    assert score(spark, texts) == [("neutral", 0.0), ("neutral", 0.0), ("neutral", 0.0), ("positive", 1 / 3),
                                   ("negative", -1.0), ("positive", 1.0), ("negative", -1.0), ("positive", 1 / 3)]


def test_group_labels_follow_the_exact_mean(spark):
    groups = {"tie": [1 / 3, 1 / 3, 1 / 3, 0.0, 0.0], "minus": [-1 / 7, -9 / 35], "below": [0.199], "none": [None],
              "thirds": [1 / 3, 1 / 15], "with null": [0.2, None], "near": [1 / 5, 1 / 5, 1 / 6]}
    rows = [(name, score) for name, scores in groups.items() for score in scores]
    found = spark.createDataFrame(rows, "name string, s double").groupBy("name").agg(sentiment.mean_label("s")).collect()
    assert dict(map(tuple, found)) == {"tie": "positive", "minus": "negative", "below": "neutral", "none": "neutral",
                                       "thirds": "positive", "with null": "positive", "near": "neutral"}


@pytest.mark.parametrize("extra, label", [(0, "positive"), (1, "neutral")])
def test_a_tie_over_many_posts_is_exact(spark, extra, label):
    # Of every five posts three score 1/3: the mean is exactly 0.2, and one more post without a mood lowers it.
    posts = spark.range(5_000_000 + extra).select(F.when(F.col("id") % 5 < F.when(F.col("id") < 5_000_000, 3).otherwise(0), F.lit(1) / 3).otherwise(0.0).alias("s"))
    assert posts.agg(sentiment.mean_label("s")).first()[0] == label


def test_hours_and_times(spark):
    df = spark.createDataFrame([("raw/reddit/cryptocurrency/2025/09/01/09/f.json.gz", "2025-09-01T08:41:00+00:00"),
                                ("raw/coingecko/bitcoin/2025/13/01/09/f", "2025-09-01T08:41:00Z"),
                                ("manual-upload.json", "junk"), ("raw/a/b/2025/09/01/24/x", "1756685100"),
                                ("raw/a/b/2025/09/01/00/x", "2025-09-01T10:00:00+02:00")], "k string, t string")
    got = df.select(hour_from_key("k"), parse_iso_time("t")).collect()
    assert [r[0] for r in got] == [dt.datetime(2025, 9, 1, 9), None, None, None, dt.datetime(2025, 9, 1, 0)]
    assert [r[1] for r in got] == [dt.datetime(2025, 9, 1, 8, 41), dt.datetime(2025, 9, 1, 8, 41), None, None,
                                   dt.datetime(2025, 9, 1, 8)]


def test_epoch_to_iso(spark):
    df = spark.createDataFrame([(1756685100.0,), (1756685100.25,)], "e double")
    assert [r[0] for r in df.select(epoch_to_iso("e")).collect()] == [
        "2025-09-01T00:05:00+00:00", "2025-09-01T00:05:00.250000+00:00"]


def test_hourly_price_counts_null_prices(spark):
    ticks = spark.createDataFrame([("bitcoin", dt.datetime(2025, 9, 1, 9), 10.0), ("bitcoin", dt.datetime(2025, 9, 1, 9), 20.0),
                                   ("bitcoin", dt.datetime(2025, 9, 1, 9), None)], "coin string, ts_hour timestamp, price_usd double")
    r = prices.hourly_price(ticks).first()
    assert (r.price_usd, r.price_sample_count) == (15.0, 3)


def test_upvote_stats_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, None, float("nan"), 0.0, 1.0, 10.0, 11.0, 100.0, 101.0, 0.5]],
                               "upvotes double")
    r = engagement.upvote_stats(df).first()
    assert (r.total_posts, r.posts_with_valid_upvotes) == (10, 7)
    assert (r.posts_with_0_upvotes, r.posts_with_1_to_10_upvotes, r.posts_with_11_to_100_upvotes,
            r.posts_with_100_plus_upvotes) == (1, 2, 2, 1)
    assert r.max_upvotes == 101.0 and r.min_upvotes == 0.0


def test_upvote_column_resolution(spark):
    df = spark.createDataFrame([(1, 2)], "score long, ups long")
    assert engagement.resolve_upvote_column(df) == "ups"
    with pytest.raises(ValueError):
        engagement.resolve_upvote_column(spark.createDataFrame([(1,)], "x long"))


def test_numbers_and_display(spark):
    df = spark.createDataFrame([(" Shiba_Inu ", "1.71e-05", "8"), ("usd-coin", "NaN", "8.5"), ("bitcoin", "abc", ""),
                                ("ETHEREUM", None, "1e3")], "c string, p string, n string")
    key = F.lower(F.trim("c"))
    got = df.select(coin_display(key), to_double("p"), to_whole("n")).collect()
    assert [tuple(r) for r in got] == [("Shiba Inu", 1.71e-05, 8), ("Usd-Coin", None, None), ("Bitcoin", None, None),
                                      ("Ethereum", None, 1000)]


def test_store_decimal_round_trip(spark):
    df = spark.createDataFrame([(0.1 + 0.2,), (67130.29,), (None,), (-0.21445966905623645,)], "x double")
    for x, d in df.select("x", to_store_decimal("x")).collect():
        assert (x is None and d is None) or abs(float(d) - x) <= 1e-15 * abs(x)


def snapshots(spark, rows):
    return spark.createDataFrame(rows, "coin string, current_ts string, ts timestamp, coin_key string, "
                                       "coin_display string, price_usd double, price_sample_count long, "
                                       "sentiment_label string, sentiment_score double")


def test_kpis_constant_series_and_latest_null(spark):
    t = dt.datetime(2025, 9, 1)
    rows = [("b", "1", t, "b", "B", 5.0, 1, "positive", 0.1), ("b", "2", t + dt.timedelta(hours=1), "b", "B", 5.0, 2, "neutral", 0.3),
            ("b", "3", t + dt.timedelta(hours=2), "b", "B", None, 3, "neutral", 0.5),
            ("e", "1", t, "e", "E", 2.0, 1, "neutral", 0.2)]
    out = {r.coin_key: r for r in dashboard.coin_kpis(snapshots(spark, rows)).collect()}
    assert out["b"].price_sentiment_corr is None and out["e"].price_sentiment_corr is None
    assert out["b"].latest_price_usd is None and out["b"].latest_price_sample_count == 3
    assert out["b"].mean_sentiment == pytest.approx(0.3)


def test_range_bounds_swapped_and_inclusive(spark):
    t = dt.datetime(2025, 9, 1)
    rows = [("b", str(i), t + dt.timedelta(hours=i), "b", "B", 1.0, 1, "neutral", 0.0) for i in range(5)]
    out = dashboard.filter_coin_range(snapshots(spark, rows), " B ", t + dt.timedelta(hours=3), t + dt.timedelta(hours=1))
    assert sorted(r.current_ts for r in out.collect()) == ["1", "2", "3"]


def test_top_sentiment_all_negative(spark):
    t = dt.datetime(2025, 9, 1)
    rows = [("b", str(i), t + dt.timedelta(hours=i), "b", "B", 1.0, 1, "negative", -0.5 - i / 10) for i in range(7)]
    top = dashboard.top_sentiment(snapshots(spark, rows)).orderBy("rank").collect()
    assert [r.current_ts for r in top] == ["0", "1", "2", "3", "4"]


def test_nested_decimals_read_back_as_doubles(spark):
    from moodtick.functions.numbers import decimals_to_double
    df = spark.sql("SELECT CAST(1.5 AS DECIMAL(38,18)) AS a, array(CAST(2.25 AS DECIMAL(38,18))) AS b, "
                   "map('k', named_struct('x', CAST(0.5 AS DECIMAL(38,18)))) AS c")
    r = decimals_to_double(df).first()
    assert r.a == 1.5 and r.b == [2.25] and r.c["k"].x == 0.5
    assert "decimal" not in decimals_to_double(df).schema.simpleString()


def test_union_feeds_keeps_duplicates(spark):
    from moodtick.operators.listings import union_feeds
    a = spark.createDataFrame([("1", "Bitcoin")], "id string, subreddit string")
    b = spark.createDataFrame([("1",)], "id string")
    assert union_feeds(a, b, a).count() == 3


def test_coin_key_strips_any_outer_space(spark):
    from moodtick.functions.coins import coin_key
    df = spark.createDataFrame([("\tBitcoin \n",), ("　Shiba_Inu ",), ("usd coin",)], "c string")
    assert [r[0] for r in df.select(coin_key("c")).collect()] == ["bitcoin", "shiba_inu", "usd coin"]


def test_time_bounds_default_to_last_week(spark):
    empty = snapshots(spark, [])
    r = dashboard.time_bounds(empty, now=dt.datetime(2025, 10, 8, 12)).first()
    assert (r.min_ts, r.max_ts) == (dt.datetime(2025, 10, 1, 12), dt.datetime(2025, 10, 8, 12))


def test_scan_snapshots_rejects_bad_input(spark):
    from moodtick.sources.snapshots import scan_snapshots
    items = spark.createDataFrame([("bitcoin", "junk", "1", "2", "neutral", "0.1")],
                                  "coin string, current_ts string, price_usd string, price_sample_count string, "
                                  "sentiment_label string, sentiment_score string")
    with pytest.raises(RuntimeError):
        scan_snapshots(items)
    with pytest.raises(ValueError):
        scan_snapshots(items, n=0)
    with pytest.raises(ValueError):
        scan_snapshots(items.drop("sentiment_score"))


def test_forum_shares_add_up_to_the_coin_hour(spark):
    h1, h2 = dt.datetime(2025, 9, 1, 3), dt.datetime(2025, 9, 1, 4)
    rows = [(h1, "Bitcoin", "btc", "bullish rally"), (h1, "Bitcoin", "btc", "crash"),
            (h1, "CryptoCurrency", "btc now", "bullish"), (h1, None, "btc", None),
            (h1, "CryptoCurrency", "btc now", "bullish"),  # repeated observation counts again
            (h2, "ethereum", None, "scam scam bullish"), (h2, "other", "nothing here", "bullish"),
            (None, "Bitcoin", "x", "gains")]
    posts = spark.createDataFrame(rows, "ts_hour timestamp, subreddit string, title string, text string")
    forums = sentiment.sentiment_by_forum(posts)
    got = {(r.coin, r.ts_hour, r.subreddit): r for r in forums.collect()}
    assert set(got) == {("bitcoin", h1, "Bitcoin"), ("bitcoin", h1, "CryptoCurrency"), ("bitcoin", h1, None),
                        ("ethereum", h2, "ethereum"), ("bitcoin", None, "Bitcoin")}
    cc = got[("bitcoin", h1, "CryptoCurrency")]
    assert (cc.post_count, cc.positive_count, cc.coin_hour_posts, cc.sentiment_label) == (2, 2, 5, "positive")
    assert cc.post_share == pytest.approx(0.4)
    whole = {(r.coin, r.ts_hour): r for r in sentiment.sentiment_by_coin(posts).collect()}
    for key, r in whole.items():
        parts = [g for k, g in got.items() if k[:2] == key]
        assert sum(g.post_count for g in parts) == r.post_count
        assert sum(g.post_share for g in parts) == pytest.approx(1.0)
        assert sum(g.score_contribution for g in parts) == pytest.approx(r.sentiment_score)
