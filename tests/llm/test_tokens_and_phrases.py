"""Token files, token alignment and phrases against plain re-computations, over small made-up texts with odd rows."""

import os
import re
import zlib
from collections import Counter, defaultdict
from glob import glob
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodtick.llm import packing, phrase_mining, tables, token_alignment, token_files, token_words

TEXTS = ["the cat sat on the mat, and the dog. " * 9, "the cat sat on the mat, and the dog. " * 9, "It's 12½ o'clock,\n\n  don't 漢字 'rest  ", "x" * 900, " a  b\tc ", "a", "", None, "   ",
         "É́ \x01 <|endoftext|> <s> é", "▁ is no space", "one\ntwo\nThree.\nFour", "word, " * 3000]
FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def byte_level():
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7 % 13, t, None if i == 3 else "en", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens string").repartition(3)


def test_files_hold_the_tokens_of_all_documents_in_order(spark, documents, byte_level, tmp_path):
    token_files.write(documents, f"{tmp_path}/tokens", keep=["lang", "n_tokens"])
    rows = token_files.read(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    text = {row.doc_id: row.text for row in documents.collect()}
    place = 0
    assert [row.doc_id for row in rows] == list(range(13))
    for row in rows:
        assert row.ids == [*byte_level(text[row.doc_id] or ""), token_files.END]
        assert (row.start, row.n_tokens, row.metadata.n_tokens) == (place, len(row.ids), "clash")
        place += len(row.ids)


def test_ids_are_in_a_dictionary_places_are_differences_and_pages_are_indexed(spark, tmp_path):
    numbers = spark.range(0, 30_000, 1, 1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", "id", F.col("id") * 7, F.lit("and more words")).alias("text"))
    token_files.write(numbers, f"{tmp_path}/tokens", row_group_bytes=1 << 16, page_bytes=1 << 12)
    files = [pq.ParquetFile(path).metadata for path in glob(f"{tmp_path}/tokens/documents/*.parquet")]
    groups = [meta.row_group(i) for meta in files for i in range(meta.num_row_groups)]
    assert len(groups) > 2 * len(files)
    columns = {c.path_in_schema: c for c in (groups[0].column(i) for i in range(groups[0].num_columns))}
    assert columns["ids.list.element"].has_dictionary_page and "DELTA_BINARY_PACKED" in columns["place"].encodings and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(column.has_offset_index for column in columns.values())
    some = token_files.read(spark, f"{tmp_path}/tokens").where("doc_id between 20000 and 20002").select("doc_id", "n_tokens")
    plan = some._jdf.queryExecution().toString()
    assert some.count() == 3 and "GreaterThanOrEqual(doc_id,20000)" in plan and "ids:array" not in plan.split("ReadSchema")[1]


def test_files_of_documents_without_ids_or_rows(spark, tmp_path):
    rows = spark.createDataFrame([(None, "b"), (2, "a"), (None, None), (2, "a")], "doc_id long, text string")
    token_files.write(rows, f"{tmp_path}/some")
    found = token_files.read(spark, f"{tmp_path}/some").orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in found] in ([(None, 0), (None, 2), (2, 3), (2, 5)], [(None, 0), (None, 1), (2, 3), (2, 5)])
    token_files.write(rows.limit(0), f"{tmp_path}/none")
    assert token_files.read(spark, f"{tmp_path}/none").count() == 0


def plain_groups(text, first, second):
    """Groups of two lists of (id, bytes) by trying every pair of ends."""
    ends = [np.cumsum([len(data) for _, data in side]).tolist() for side in (first, second)]
    groups, i, j = [], 0, 0
    for k, end in enumerate(ends[0], 1):
        if end in ends[1]:
            m = ends[1].index(end) + 1
            groups.append(([t for t, _ in first[i:k]], [t for t, _ in second[j:m]]))
            i, j = k, m
    return groups


def test_groups_links_and_counts_equal_brute_force(documents, byte_level):
    aligner = token_alignment.Aligner(f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    expected = {}
    for row in documents.collect():
        data = f" {row.text}".encode() if row.text else b""
        sides = [[(t, aligner.first[t]) for t in byte_level(f" {row.text}")], [(t, aligner.second[t]) for t in pieces.encode(row.text)]] if row.text else [[], []]
        if any(b"".join(part for _, part in side) != data for side in sides):
            sides = [[], []]
        groups = plain_groups(row.text, *sides)
        expected[row.doc_id] = groups, Counter((a, b) for x, y in groups for a in x for b in y), list(map(len, sides))
    held = Counter(pair for _, links, _ in expected.values() for pair in links)
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    found = token_alignment.align(documents, texts=True).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        groups, links, sizes = expected[row.document.doc_id]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert row.groups == text and row.groups_sha256 == (sha256(text.encode()).hexdigest() if text else "")
        assert [row.n_a, row.n_b, row.n_groups, row.n_links] == [*sizes, len(groups), links.total()]
        assert row.count_sum == sum(held[pair] * n for pair, n in links.items())
        assert row.n_best == sum(n for pair, n in links.items() if held[pair] == highest[pair[0]])
    assert sum(row.n_a == 0 for row in found) == 3


def test_aligned_words_are_held_once():
    aligner = token_alignment.Aligner(f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    first = [(text, links.tolist(), *sizes) for text, links, *sizes in aligner.documents(TEXTS)]
    assert len(aligner.known) > 20 and not aligner.words.known
    aligner.known.clear()
    assert [(text, links.tolist(), *sizes) for text, links, *sizes in aligner.documents(TEXTS)] == first


def test_counts_reach_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 10)
    rows = spark.createDataFrame([(i, "some words") for i in range(20)], "doc_id long, text string").coalesce(1)
    found = token_alignment.align(rows).collect()
    assert {(row.n_links, row.n_best, row.count_sum) for row in found} == {(2, 2, 40)}
    assert token_alignment.align(rows.limit(0)).count() == 0


def test_files_hold_few_long_rows(spark):
    rows, _ = tables.written_to(spark.range(10).coalesce(1), "rows", 4)
    files = rows.groupBy(F.input_file_name()).count().collect()
    assert sorted(row["count"] for row in files) == [2, 4, 4]


def test_plain_words_are_merged_without_the_rest_of_the_tokenizer(monkeypatch):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    encoder, seen = packing.Encoder(f"{FOLDER}/word_bpe_49k.json"), []
    whole = encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda data: seen.append(data) or whole(data))
    texts = ["The strangest Straße, déjà vu. naïve ÿ", "thinglying aireoiai.", "a, b. c"]
    more = ["É́ don't 3.5, e\u0301 ﬁ ²x ÷ é, é. !., a..b a.b,c ...c", "İstanbul ǅ \x01 a\x01b <|endoftext|> 漢字", *TEXTS]
    for some, mixed in ((texts, False), (more, True)):
        seen.clear()
        found = [np.frombuffer(data, "<u4").tolist() for data in encoder.encode(some)]
        assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in some]
        assert any(data.translate(None, b"\x01., ") for data in seen) == mixed


def test_plain_words_are_merged_many_at_a_time(byte_level, monkeypatch):
    coder, calls = token_words.WordTokens(f"{FOLDER}/byte_bpe_50k.json"), []
    merger = coder.merger
    monkeypatch.setattr(coder, "merger", SimpleNamespace(encode_batch_fast=lambda texts, **options: calls.append(texts) or merger.encode_batch_fast(texts, **options)))
    made_up = " ".join(a + b + c + end for a in "aéßñ" for b in "bcdfg" for c in "eioÿ漢" for end in ("", ",", "."))
    texts = [made_up, "Straße, ÿ ÿÿ. x\0y \0 ..., a.b,c", *TEXTS]
    numbers = lambda: [np.frombuffer(data, "<u4").tolist() for data in coder.encode(texts)]
    expected = [byte_level(text or "") for text in texts]
    assert numbers() == expected and 0 < len(calls) < 5
    monkeypatch.setattr(token_words, "REMEMBERED", 10)
    coder.known["unused"] = b""
    calls.clear()
    assert numbers() == expected and "unused" not in coder.known and len(calls) < 3  # words in use are still known
    coder.known.clear()
    coder.parts.clear()
    coder.gap = None  # as for a vocabulary without the letter that keeps words apart
    assert numbers() == expected


def plain_collocations(rows, longest, least, top):
    words, places = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            places.update((lang or "und", tuple(found[i : i + k])) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    frequent = {key: n for key, n in places.items() if n >= least and len(key[1]) > 1}
    result = []
    for (lang, phrase), a in frequent.items():
        if any(other == lang and len(longer) > len(phrase) and n >= a and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer))) for (other, longer), n in frequent.items()):
            continue
        cuts = [(1000 * a * words[lang] // (places[lang, phrase[:k]] * places[lang, phrase[k:]]), k, places[lang, phrase[:k]], places[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, l, r = min(cuts)
        result.append((lang, -score, -a, " ".join(phrase).encode(), l, r, words[lang]))
    ranks = Counter()
    for lang, score, a, phrase, l, r, n in sorted(result):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, n, -score


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_collocations_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(phrase_mining, "BLOCK_BYTES", block_bytes)
    draw = np.random.default_rng(2)
    parts = ["New York", "new york city", "a a a a a a", "É é", "to be or not to be", "x", "y,", "z.\n", "\x0b", "\t", "  w", "\x00"]
    rows = [(" ".join(draw.choice(parts, 12)), ["en", "de", None][i % 3]) for i in range(150)] + [(None, "en"), ("", None), (" , ", "fr")]
    table = spark.createDataFrame([(t, lang, "clash") for t, lang in rows], "text string, lang string, words string").repartition(2)
    found = phrase_mining.collocations(table, least=8, top=20)
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(rows, 5, 8, 20))
    assert phrase_mining.collocations(table.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3 * 10**12 + 1
    phrases = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, big + 2), ("en", "a b", 2, big)], "lang string, phrase string, length int, n long")
    monkeypatch.setattr(phrase_mining, "frequent_phrases", lambda *_: (phrases, spark.createDataFrame([("en", 9 * big)], "lang string, total long")))
    assert phrase_mining.collocations(phrases).first().score == 1000 * big * 9 * big // (big * (big + 2))


def test_blocks_hold_every_row_once(spark):
    import pyarrow as pa

    texts = ["a" * n for n in (0, 5, 100, 3, 0, 0, 7, 50)]
    batches = [pa.record_batch([texts[i : i + 3] + [None]], names=["text"]) for i in range(0, 8, 3)]
    found = [table.column(0).to_pylist() for table in tables.blocks(batches, 0, 20)]
    assert sum(found, []) == [text for batch in batches for text in batch.column(0).to_pylist()]
    assert all(sum(len(t or "") for t in block[:-1]) < 20 for block in found)
