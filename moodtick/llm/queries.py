"""Corpus jobs over the tables of a folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm import (
    byte_bpe,
    html_text,
    language_model,
    licenses,
    nearest,
    packing,
    phrase_mining,
    quality_classifier,
    quality_rules,
    simhash,
    tables,
    token_alignment,
    token_files,
    url_filter,
)
from moodtick.session import new_work_dir
from moodtick.sources.tables import read_table


def remainder(divisor: int) -> Column:
    """Splits documents by a checksum of their id, whatever the order or number of rows; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def outlier_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document and whether it passes them and is no outlier of its language and source."""
    rows = tables.written(quality_rules.with_statistics(read_table(spark, folder, "documents"), keep=["doc_id"]), "statistics")
    return quality_rules.judge(rows, quality_rules.fit(rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(remainder(3) != 1).select("doc_id", F.col("quality").alias("label"))
    machine = quality_classifier.train(documents, labels)
    scored = quality_classifier.score(documents, machine, keep=["doc_id"])
    return scored.select("doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.search(nearest.index(vectors, k=5), vectors.where(F.col("vec_id") % 50 == 0), k=5)


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with checksums of its ids and of the bytes decoded from them."""
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), keep=["doc_id"]), keep=["doc_id", "ids"])
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document states, with the places of the three most common phrases."""
    return licenses.scan(read_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document by a model of six sevenths of them, and by plain word counts."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", F.coalesce(remainder(7) != 2, F.lit(True)).alias("learn"))
    return language_model.scores(documents, "learn").select(
        "doc_id", (remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract(read_table(spark, folder, "pages"), keep=["page_id"])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its words; the pages' texts teach the words."""
    pages = read_table(spark, folder, "pages")
    return url_filter.judge(pages, tables.written(url_filter.word_counts(pages, "html"), "words"))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the corpus written as token files, with a checksum of the ids read back."""
    path = new_work_dir(spark, "token-files")
    token_files.write(read_table(spark, folder, "documents"), path)
    return tables.with_computed(token_files.read(spark, path), lambda ids: [(zlib.crc32(some.astype("<u4")),) for some in ids],
                                ["ids"], "ids_crc32 long", keep=["doc_id", "start", "n_tokens"])


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common its linked pairs are."""
    return token_alignment.align(read_table(spark, folder, "documents"), keep=["doc_id"]).select(
        "document.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrase_mining.collocations(read_table(spark, folder, "documents"))
