"""Feeds with other columns, and tags from alias tables; all posts are made up."""

import datetime as dt

import pytest

from moodtick.functions.coins import COIN_ALIASES, infer_coin
from moodtick.operators.aliases import tag_by_alias_table

HOUR = dt.datetime(2025, 9, 1, 10)


def posts(spark):
    rows = [("other", "buy shiba inu now", None), ("Bitcoin", "w777 up", None), ("other", "w777,", "w12 w9"), (None, None, None), ("w5", "", "x"),
            ("other", "shiba", "inu"), ("other", "shiba  inu", ""), ("other", "btc", "ETH"), ("other", "", " ")]
    return spark.createDataFrame([(str(i), *row) for i, row in enumerate(rows)], "file_key string, subreddit string, title string, text string")


def test_ten_thousand_aliases(spark):
    rows = [(f"w{i}", f"w{i}", 100 + i) for i in range(10_000)] + [("shib", "shiba inu", 3), ("bitcoin", "btc", 1), ("other coin", "btc", 2), (None, "up", 0), ("up", "up", None), ("none", "", 0)]
    table = spark.createDataFrame(rows, "coin string, alias string, priority int")
    found = dict(map(tuple, tag_by_alias_table(posts(spark), table).collect()))
    assert found == {"0": "shib", "1": "bitcoin", "2": "w9", "3": None, "4": "w5", "5": "shib", "6": None, "7": "bitcoin", "8": None}


def test_the_five_coins_get_the_same_tags(spark):
    table = spark.createDataFrame([(coin, alias, i) for i, (coin, names) in enumerate(COIN_ALIASES) for alias in names], "coin string, alias string, priority int")
    found = dict(map(tuple, tag_by_alias_table(posts(spark), table).collect()))
    assert found == dict(map(tuple, posts(spark).select("file_key", infer_coin()).collect()))
    assert set(dict(map(tuple, tag_by_alias_table(posts(spark), table.limit(0)).collect())).values()) == {None}
