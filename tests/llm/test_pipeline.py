import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus: plain texts, one copied ten times, some shouted, and rows with nulls."""
    draw = np.random.default_rng(8)
    words = ["".join(draw.choice(list("abcdefgh"), draw.integers(3, 9))) for _ in range(3000)]
    good = [" ".join(draw.choice(words, 150)) for _ in range(200)]
    texts = [*good, *[good[0]] * 10, *(" ".join(draw.choice(words, 150)).upper() + "!!" for _ in range(100)), None, ""]
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en" if i % 9 else None, f"src{i % 3}", None if t is None else len(t), "extra") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 210)) for i in range(0, 310, 2)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_clean_documents_are_packed_once(spark, folder):
    packed = corpus_pipeline.run(spark, folder).select("doc_id", "length", "sequence_id").toPandas()
    assert set(packed.doc_id) == set(range(200))
    assert packed.groupby("sequence_id").length.sum().max() <= 2048


def test_stages_pass_on_the_columns_they_got(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, folder).columns == documents.columns
        assert stage(spark, documents.limit(0), folder).count() == 0
