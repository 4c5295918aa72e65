"""Scores kept by text, and hours that run again for missed files; all posts and runs are made up."""

import datetime as dt
from moodtick.operators.sentiment import model_scorer
from moodtick.sinks import score_store

HOUR = dt.datetime(2025, 9, 1, 10)
LATER = HOUR + dt.timedelta(hours=1)


def posts(spark, *rows):
    return spark.createDataFrame(rows, "ts_hour timestamp, text string")


def counting_model(path):
    """A classifier that notes every text it is given."""
    def factory():
        def predict(texts):
            with open(path, "a") as seen:
                seen.writelines(f"{t!r}\n" for t in texts)
            return [("POSITIVE", 0.5)] * len(texts)
        return predict
    return factory


def test_no_text_is_scored_twice(spark, tmp_path):
    store, seen = f"{tmp_path}/store", f"{tmp_path}/seen"
    scorer = model_scorer(counting_model(seen))
    long = "rally " * 200
    first = posts(spark, (HOUR, "up"), (HOUR, "up"), (HOUR, "Up"), (HOUR, " "), (HOUR, None), (HOUR, long), (HOUR, long + "x"))
    assert score_store.add_texts(first, store, "a", scorer) == 3
    assert score_store.add_texts(first, store, "a", scorer) == 0
    assert score_store.add_texts(posts(spark, (LATER, "up"), (LATER, "down")), store, "a", scorer) == 1
    assert sorted(open(seen)) == sorted(f"{t!r}\n" for t in ["up", "Up", long[:512], "down"])
    rows = {r.input_text: (r.first_hour, r.post_count) for r in score_store.read_scores(spark, store, "a").collect()}
    assert rows == {"up": (HOUR, 3), "Up": (HOUR, 1), long[:512]: (HOUR, 2), "down": (LATER, 1)}
    assert sorted(map(tuple, score_store.texts_scored(spark, store, "a").collect())) == [(1, 3), (3, 1)]


def test_a_run_that_broke_off_is_repeated(spark, tmp_path):
    store = f"{tmp_path}/store"
    table = posts(spark, (HOUR, "up"), (HOUR, "up"))
    score_store.add_texts(table, store, "a")
    (tmp_path / "store/version=a/run=1/uses/_SUCCESS").unlink()  # as if the run had ended between its two parts
    assert score_store.read_scores(spark, store, "a").first().post_count == 0
    assert score_store.add_texts(table, store, "a") == 0
    assert score_store.read_scores(spark, store, "a").first().post_count == 2


def at(minute):
    return LATER + dt.timedelta(minutes=minute)
