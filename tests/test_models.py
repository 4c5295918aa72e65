"""The classifier path (pandas UDF on executors) against the native word-list scorer."""

from pyspark.sql import functions as F

from moodtick.plans import posts


def test_model_path_equals_native_scorer_on_whole_table(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        model = posts.score_sentiment(spark, folder).select("file_key", "sentiment_label", "sentiment_score")
        native = posts.score_sentiment_lexicon(spark, folder)
        diff = (model.join(native.withColumnsRenamed({"sentiment_label": "l", "sentiment_score": "s"}), "file_key", "full_outer")
                .where(~F.col("sentiment_label").eqNullSafe(F.col("l")) | (F.abs(F.col("sentiment_score") - F.col("s")) > 1e-12)
                       | F.col("s").isNull() | F.col("sentiment_score").isNull()))
        assert diff.count() == 0
        assert model.count() == native.count()
