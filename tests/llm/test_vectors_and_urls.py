import math
from itertools import product

import numpy as np
import pytest

from moodtick.llm import nearest, url_filter


@pytest.mark.parametrize("shard_rows, query_rows", [(nearest.SHARD_ROWS, nearest.QUERY_ROWS), (300, 10)])
def test_neighbours_are_nearly_all_found_and_ranked(spark, shard_rows, query_rows):
    draw = np.random.default_rng(1)
    centers = draw.normal(size=(20, 16))
    vectors = [*(centers[i % 20] + 0.5 * draw.normal(size=16) for i in range(1500)), *([np.ones(16)] * 30)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] + [1.0] * 15), (9050, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.search(nearest.index(table, 5, shard_rows), table.where("vec_id % 50 = 0"), 5, query_rows=query_rows).toPandas()
    unit = np.array(vectors, np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(len(scores)), -scores.round(12)))[:5]
        hits += len(set(best) & set(own.vec_id))
        own = own.sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own.score, scores[own.vec_id])
    assert found.query_id.nunique() == 31 and hits >= 0.95 * 5 * 31
    assert found[found.query_id == 1500].sort_values("rank").vec_id.tolist() == [1501, 1502, 1503, 1504, 1505]


def test_an_empty_table_has_no_neighbours(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.search(nearest.index(table, 5), table, 5).count() == 0


def test_rules_and_words_decide_on_urls(spark):
    urls = ["http://A.Example.NET/en/x?y", "http://example.net/de/", "https://example.org/fr/#a", "https://cheappills.example.com/buy", "http://goodfood.example.com/eat",
            "http://goodfood.example.com/eat", None, "no scheme", "x://", "http://notnet/", "http://net"] + [f"http://goodfood{i}.example.com/eat" for i in range(9)]
    table = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    counts = spark.createDataFrame([("cheap", 50), ("pills", 40), ("good", 60), ("food", 70), ("example", 10), ("com", 90)], "word string, n long")
    found = {r.page_id: r for r in url_filter.judge(table, counts).collect()}
    assert len(found) == len(urls)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(4)] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"),
        ("example.org", "/fr/", "org/fr/", "allow"), ("cheappills.example.com", "/buy", None, "block")]
    assert all(found[i].verdict == "allow" for i in range(4, 11)) and found[6].host == found[7].path == "" and found[10].rule is None


def test_the_likeliest_split_wins():
    counts = {"now": 5, "here": 5, "nowhere": 50, "in": 100}
    assert url_filter.best_split("nowherein", counts, 160) == ["nowhere", "in"]
    assert url_filter.best_split("", counts, 160) == []


def test_the_company_of_telling_words_decides(spark):
    """Made-up hosts: "win" and "bonus" are on no list."""
    told = "<p>Casino and poker!</p><b>Slots</b>"
    rows = [*[("http://casinowin.example.com/a", None)] * 20, *[("http://bonusland.example.com/a", told)] * 20, *[(f"http://goodfood.example.com/{i}", "<p>casino") for i in range(300)],
            ("http://bigwin.example.com/a", None), ("http://bonus.example.com/a", None), ("http://goodfood.example.com/ads", None), ("http://poker.example.com/a", None)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    counts = spark.createDataFrame([(word, 50) for word in ("casino", "win", "bonus", "land", "good", "food", "big", "poker", "example")], "word string, n long")
    found = {r.page_id: r.verdict for r in url_filter.judge(pages, counts).collect()}
    assert [found[i] for i in (0, 20, 40, 340, 341, 342, 343)] == ["block", "block", "allow", "block", "block", "allow", "block"]


def test_no_split_is_likelier_than_the_one_chosen():
    counts = {"a": 9, "ab": 5, "b": 3, "ba": 7, "aba": 2, "bab": 1}
    total = sum(counts.values())
    worth = lambda words: sum(math.log(counts[w] / total) if w in counts else math.log(10 / total) - 2.3 * len(w) for w in words)
    for name in map("".join, product("abc", repeat=6)):
        splits = []
        for cuts in product((False, True), repeat=5):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut]
            splits.append([name[a:b] for a, b in zip([0, *ends], [*ends, 6])])
        assert worth(url_filter.best_split(name, counts, total)) == pytest.approx(max(map(worth, splits)))
