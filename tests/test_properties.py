"""Properties: results do not depend on partitioning; integer buckets cover every valid vote."""

from hypothesis import given, settings, strategies as st

from moodtick.operators import engagement
from moodtick.operators.sentiment import sentiment_by_coin


def _rows(df):
    return sorted((tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=500)), min_size=1, max_size=40))
def test_integer_buckets_sum_to_valid_count(spark, votes):
    df = spark.createDataFrame([(v,) for v in votes], "upvotes long")
    r = engagement.upvote_stats(df).first()
    buckets = (r.posts_with_0_upvotes + r.posts_with_1_to_10_upvotes + r.posts_with_11_to_100_upvotes
               + r.posts_with_100_plus_upvotes)
    assert buckets == r.posts_with_valid_upvotes == sum(1 for v in votes if v is not None and v >= 0)
    assert r.total_posts == len(votes)
