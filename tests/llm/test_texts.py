"""Operators on texts against plain re-computations, over small rows with nulls, blanks, ties and repeats."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodtick.llm import byte_bpe, html_text, language_model, licenses, packing, quality_classifier, quality_rules, simhash

# Made-up texts; the last ones are odd on purpose.
TEXTS = ["the cat sat on the mat. " * 9, "the cat sat on the mat. " * 9, "Released under the MIT License.\nApache license; GNU General  Public-License, version 3",
         "It's 12½ o'clock,\n\n  don't 漢字 'rest  ", "x" * 900, "a b c", "A B C", "", "   \n\t ", None, "É́ \x01 <|endoftext|> é", "word " * 3000]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i == 3 else "en", "web" if i % 2 else None, None if t is None else len(t), "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string")


def test_byte_tokens_match_the_reference_encoder_and_decode_exactly(documents):
    coder = byte_bpe.Coder(byte_bpe.ranks_path(None))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents, keep=["doc_id"])).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(documents):
    pieces = packing.pack(packing.token_pieces(documents, capacity=64), capacity=64).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    for doc, own in pieces.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids]).tolist()
        assert ids == [*tokenizer.encode(TEXTS[doc] or "", add_special_tokens=False).ids, 0]
        assert (own.length.iloc[:-1] == 64).all() and own.start.tolist() == [64 * i for i in range(len(own))]
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 64
    assert pieces.sequence_id.nunique() <= math.ceil(pieces.length.sum() / 64) + 1


def test_crossover_keeps_every_piece_once_and_every_bin_within_capacity():
    draw = np.random.default_rng(1)
    lengths = draw.integers(1, 100, 300)
    parents = []
    for _ in range(2):
        bins = np.full(300, -1)
        for part in np.array_split(draw.permutation(300), 3):
            room = (100 - np.bincount(bins[bins >= 0], lengths[bins >= 0])).astype(int).tolist() if (bins >= 0).any() else []
            packing.best_fit(lengths, part, bins, room, 100)
        parents.append(bins)
    child = packing.crossover(lengths, *parents, 100, draw)
    fill = np.bincount(child, lengths)
    assert (child >= 0).all() and fill.max() <= 100 and fill.min() > 0


def test_license_phrases_and_labels(documents):
    word, lower = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = {row.doc_id: row for row in licenses.scan(documents).collect()}
    for i, text in enumerate(TEXTS):
        words = word.findall((text or "").translate(lower))
        places = [k for phrase in licenses.PHRASES.values() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
    assert found[2].base_labels == "apache,gpl,mit"
    assert found[2].labels == "apache,gpl,gpl-3.0,mit"


def test_a_license_named_inside_another_is_not_found_twice(spark):
    text = "Licensed under the GNU Lesser General Public License version 3 or SPDX-License-Identifier: MPL-2.0"
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "gpl,lgpl-3.0,mpl-2.0" and row.score == 1.0


def test_equal_rows_get_the_labels_of_a_single_one(spark):
    texts = ["Public Domain Dedication and License", "Dual: MIT License or Apache License 2.0, or the MIT License"]
    single = {r.doc_id: r.labels for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    copies = licenses.scan(spark.createDataFrame(list(enumerate(texts)) * 3, "doc_id long, text string")).collect()
    assert len(copies) == 6 and all(r.labels == single[r.doc_id] for r in copies) and single[0] == "pddl-1.0"


@pytest.mark.parametrize("text, label", [
    ("Available under CC BY-SA 4.0", "cc-by-sa-4.0"), ("Distributed under the BSD 3-Clause", "bsd-3-clause"), ("Released under CC0 1.0", "cc0-1.0"), ("Licensed under Creative Commons Zero", "cc0-1.0"), ("CeCILL, version 2", "cecill-2.1"),
    ("Historical Permission Notice and Disclaimer", "hpnd"), ("Provided under MIT No\nAttribution", "mit-0"), ("in the public-domain", "public-domain")])
def test_names_are_found_without_the_word_license(spark, text, label):
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == label and row.score > 0


# Openings of public license notices, partly as comments in source code.
@pytest.mark.parametrize("text, labels", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files (the \"Software\"), to deal", "mit"),
    ("Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that", "bsd"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\");\n// you may not use this file except in compliance with the License.", "apache,apache-2.0"),
    ("under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 2 of the License, or", "gpl,gpl-2.0"),
    ("the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of", "gpl,lgpl-3.0"),
    ("This is GPLv3 code", "gpl-3.0"), ("under the BSD license", "bsd"), ("Photo: CC-BY-SA", "cc-by-sa"), ("Send a cc by mail", ""),
    ("see https://creativecommons.org/publicdomain/zero/1.0/", "cc0-1.0"), ("the LGPL v2.1 and the AGPL", "agpl-3.0,lgpl-2.1")])
def test_notices_and_short_names(spark, text, labels):
    assert licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == labels


def wordings(name):
    """Every choice of the groups in a regular expression."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", name)
    return {name} if group is None else {w for part in [*group[1].split("|"), *[""] * len(group[2])] for w in wordings(name[: group.start()] + part + name[group.end() :])}


def test_every_wording_holds_its_keyword():
    for line in licenses.LICENSES.strip().splitlines():
        _, keyword, name = line.split("|", 2)
        for wording in wordings(name):
            for text in (wording.replace(" ?", ""), wording.replace(" ?", " ")):
                assert keyword in text.lower() and any(part in text.lower() for part in licenses.STATED), (keyword, wording)


def test_base_counts():
    n_words, chars, symbols, dup_lines, repeated, *_ = quality_rules.base_counts("a b c a b c\nü |\nü |\n\n")
    assert (n_words, chars, symbols, dup_lines, repeated) == (10, 10, 2, 1, 6)
    assert quality_rules.base_counts(None) == quality_rules.base_counts("") == (0,) * 7
    for text in ["a a a a", "x y z x y z y z x y", "a b a b a b c"]:
        words = text.split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
        assert quality_rules.base_counts(text)[4] == len(inside)


def test_outliers_of_a_group_are_rejected(spark):
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("abcdefgh"), draw.integers(3, 9))) for _ in range(2000)]
    plain = [" ".join(draw.choice(words, 120)) for _ in range(200)]
    odd = [" ".join(w + "###" for w in draw.choice(words, 120)) for _ in range(10)]
    rows = [(i, t, "en", None) for i, t in enumerate([*plain, *odd, None])]
    counted = quality_rules.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), keep=["doc_id"])
    kept = {r.doc_id: r.kept for r in quality_rules.judge(counted, quality_rules.fit(counted)).collect()}
    assert all(kept[i] for i in range(200)) and not any(kept[i] for i in range(200, 211))


def test_repetition_alone_makes_an_outlier(spark):
    draw = np.random.default_rng(4)
    words = ["".join(draw.choice(list("abcdefgh"), draw.integers(3, 9))) for _ in range(2000)]
    texts = [draw.choice(words, 120).tolist() for _ in range(201)]
    texts[200][27:54] = texts[200][:27]  # 45 % of the words are in repeated passages
    counted = quality_rules.with_statistics(spark.createDataFrame([(i, " ".join(t), "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"), keep=["doc_id"])
    rows = quality_rules.judge(counted, quality_rules.fit(counted)).collect()
    assert not any(r.base_failed for r in rows) and [r.doc_id for r in rows if not r.kept] == [200]


def test_no_documents_have_no_estimate(documents):
    counted = quality_rules.with_statistics(documents.limit(0), keep=["doc_id"])
    assert quality_rules.fit(counted) is None and quality_rules.judge(counted, None).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = " ".join(draw.choice(list("abcdefghijklmnop"), 400))
    near = [base[: i * 2] + "z" + base[i * 2 + 1 :] for i in range(0, 60, 3)]
    texts = [*TEXTS, base, base, *near, *(" ".join(draw.choice(list("abcdefgh"), 30)) for _ in range(40))]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas().sort_values("doc_id")
    prints = np.array([simhash.fingerprint(t) for t in texts])
    label = np.arange(len(texts))
    simhash.join_labels(label, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= simhash.MAX_BITS))
    assert rows.fingerprint.tolist() == prints.tolist() and rows.component_id.tolist() == label.tolist()


def test_one_row_of_each_group_stays_even_without_ids(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (2, "one two three four five"), (1, "one two three four five"), (1, "one two three four five"), (7, None)]
    left = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, "a b c d e f"), (1, "one two three four five"), (7, "")]


def test_every_pair_within_one_bit_meets_at_an_anchor():
    values = np.random.default_rng(2).integers(0, 1 << 21, 500)
    for bit in (None, 0, 13, 20):
        other = values if bit is None else values ^ (1 << bit)
        row, anchor, nearest = simhash.anchors(values)
        home = dict(zip(row[nearest].tolist(), anchor[nearest].tolist()))
        sent = set(zip(*(x.tolist() for x in simhash.anchors(other)[:2])))
        assert all((i, home[i]) in sent for i in range(500))


def test_scores_learn_quality_and_are_defined_for_odd_texts(spark, documents):
    draw = np.random.default_rng(4)
    words = ["".join(draw.choice(list("abcdefgh"), 5)) for _ in range(500)]
    good, bad = [" ".join(draw.choice(words, 60)) for _ in range(300)], [" ".join(draw.choice(words, 60)).upper() + "!!" for _ in range(300)]
    rows = [(i, t, len(t), int(i < 300)) for i, t in enumerate(good + bad)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label int")
    machine = quality_classifier.train(labelled.drop("label"), labelled.where("doc_id % 3 <> 1").select("doc_id", "label"))
    held = quality_classifier.score(labelled.where("doc_id % 3 = 1"), machine).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(documents, machine, keep=["doc_id"]).collect())


def test_pairwise_terms_equal_the_sum_over_all_pairs():
    draw = np.random.default_rng(6)
    machine = quality_classifier.Machine(0.1, draw.normal(size=quality_classifier.FEATURES), draw.normal(size=(quality_classifier.FEATURES, 3)) * 0.1)
    index = quality_classifier.features("one two three two", 17)
    x = quality_classifier.values_of(index)
    pairs = sum(float(machine.factors[a] @ machine.factors[b]) * x[i] * x[j] for i, a in enumerate(index) for j, b in enumerate(index) if i < j)
    assert machine.score(index) == pytest.approx(1 / (1 + math.exp(-(0.1 + float(machine.weights[index] @ x) + pairs))), rel=1e-4)


def test_likelihoods_by_counts_and_by_the_model(documents):
    found = language_model.scores(documents.withColumn("learn", F.col("doc_id") % 4 != 1), "learn").collect()
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, words in tokens.items() if i % 4 != 1 for w in words)
    total = sum(counts.values())
    assert len(found) == len(TEXTS)
    for row in found:
        words = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert row.score < 0


def test_a_word_depends_on_the_whole_word_before(spark):
    texts = ["red cat", "bad dog"] * 20 + ["red cat", "red dog", "bad cat", "bad dog"]
    rows = spark.createDataFrame([(i, t, i < 40) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    score = {row.doc_id: row.score for row in language_model.scores(rows, "learn").collect()}
    assert min(score[40], score[43]) > max(score[41], score[42]) + 0.5


def test_seats_stay_between_one_table_and_one_for_each_customer():
    customers = np.array([0, 1, 2, 50, 10**9])
    tables = language_model.seat(customers, np.full(5, 0.5), 0.5, np.random.default_rng(1))
    assert tables[:2].tolist() == [0, 1] and (tables[2:] >= 1).all() and (tables <= customers).all()


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>One<p>Two <b>bold</b><br>next", "One\n\nTwo bold\nnext"),
    ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"), ("<ol class=x start='7'><li>a<li>b</ol>", "7. a\n8. b"),
    ("<table><tr><th>Name<th>N<tr><td>Barbara<td>22</table>", "Name     N\nBarbara  22"),
    ("<head><title>t</title></head><div hidden>no</div><p style='display: none'>no</p><script>'</p>'</script>yes", "yes"),
    ("<tr><td>a<td>b</tr>c", "a  b\nc"), ("<table><tr><td>a</table><tbody><tr><td>b<td>c<tr><td>d</tbody>", "a\n\nb  c\nd"),
    ("<html><head><title>t</title><p>Hello</html>", "Hello"), ("<head><meta charset=utf-8><bgsound src=a>\n<style>p {}</style> Hello <b>you</b>", "Hello you"),
    ("<head><noscript><img src=a>no</noscript><script>no</script>\n</head>yes", "yes"),
    ("<pre>a  b\n c</pre>", "a  b\n c"), ("<div>" * 3000 + "deep", "deep"), ("a < b <unclosed", "a < b <unclosed"),
])
def test_visible_text(html, text):
    assert html_text.render(html) == text


@pytest.mark.parametrize("html", [
    "<table>" + "<tr><td>a<td>b" * 2000 + "<tr><td>" + "wide " * 4000 + "<td>c</table>",
    "<table><tr>" + "<td>cell" * 2000 + "<td>" + "line<br>" * 3000 + "</table>",
    "<blockquote>x" * 3000, "<ul><li>x" * 3000, "<table><tr><td>a<td>b<tr><td>" * 300 + "x"])
def test_a_text_is_never_much_longer_than_its_page(html):
    text = html_text.render(html)
    assert len(text) <= 4 * len(html)
    assert sorted(re.findall("[a-wyz]+", text)) == sorted(re.findall("[a-wyz]+", re.sub("<[^>]*>", " ", html))) and text.count("x") == re.sub("<[^>]*>", "", html).count("x")


def test_computed_columns_replace_those_of_the_same_name(spark):
    rows = spark.createDataFrame([(1, "a b c", "<p>x", "old", "old", 7, "en", "web", "old", "old")],
                                 "doc_id long, text string, html string, ids string, Offsets string, fingerprint long, lang string, source string, n_words string, kept string")
    assert html_text.extract(rows).first().text == "x"
    assert byte_bpe.decode(byte_bpe.encode(rows)).first().decoded == b"a b c"
    assert simhash.near_duplicates(rows).first().component_id == 1
    assert quality_rules.judge(quality_rules.with_statistics(rows), None).select("n_words", "kept").first() == (3, False)


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "<p>x"), (2, None), (2, None)], "page_id long, html string")
    assert sorted(map(tuple, html_text.extract(pages, keep=["page_id"]).collect())) == [(1, "x"), (2, ""), (2, "")]
