"""URL filter: explicit rules first, then a classifier over the words that hosts are made of.

Host names run words together ("cheappills"). A unigram model of the corpus's own words finds the
likeliest split of each name by the Viterbi algorithm. A multinomial naive Bayes classifier then
weighs the words of host and path.

The classifier learns from the pages at hand. A short list of telling words gives it examples of the
blocked class: pages whose text has several of them, and URLs that hold one. A word never vouches for
itself: the telling word that makes a URL an example is left out of what the example teaches. So
the company of such words counts against URLs without any, and a telling word in good company is let pass.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick import session
from moodtick.llm import tables

#: (verdict, host and path). A rule covers its host and all subdomains; the longest that fits wins.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
#: Words that are common where nobody wants to read.
TELLING = ["ads", "adult", "bets", "casino", "escort", "gambling", "jackpot", "malware", "phishing", "pills", "poker", "porn", "slots", "spam", "viagra", "warez", "xxx"]
#: A page whose text has so many different telling words is an example of the blocked class.
TOLD_BY_TEXT = 3
#: How much likelier a telling word is in the blocked class, before anything is learned about it.
HEAD_START = 20
#: The longest name between two dots that a host can have.
LONGEST_WORD = 63
BUCKETS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null URL and for one without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def first_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))

    return tuple(F.coalesce(*(F.when(fits(rule), F.lit(value)) for verdict, rule in ordered for value in [(rule, verdict)[i]])) for i in (0, 1))


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """(word, n) of the letters-only words of markup or text, counted in parts first."""
    session.ship_library()
    pattern = re.compile(r"<[^>]*>|([^\W\d_]+)")

    def run(batches):
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0):
                seen.update(pattern.findall((text.as_py() or "").lower()))
            seen.pop("", None)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    return texts.select(column).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The words whose product of probabilities is highest. An unknown word is the less likely the longer it is."""
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end], 0)
            options.append((best[start] + (math.log(n / total) if n else math.log(10 / total) - 2.3 * (end - start)), start))
        score, start = max(options)
        best.append(score)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``names`` (name, distinct) with ``words``, split by the unigram ``counts`` (word, n)."""
    total = max(1, int(counts.agg(F.sum("n")).first()[0] or 0))
    pieces = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")).select(
        "name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("size"))
    pieces = pieces.select("name", F.expr("substring(name, start, size)").alias("word")).distinct()
    known = pieces.join(counts, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))
    return tables.with_computed(names.join(known, "name", "left"), lambda name, known: ((best_split(a, dict(b or {}), total),) for a, b in zip(name, known)),
                                ["name", "known"], "words array<string>", keep=["name"])


def bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def told_by_text(html: Column, telling: list[str]) -> Column:
    """Whether the text between a page's tags has ``TOLD_BY_TEXT`` different telling words; false for null."""
    page = F.lower(html)
    enough = lambda text: F.size(F.array_distinct(F.regexp_extract_all(text, F.lit(rf"\b(?:{'|'.join(telling)})\b"), F.lit(0)))) >= TOLD_BY_TEXT
    # Few pages have the words at all, so few have their tags removed.
    return F.when(enough(page), enough(F.regexp_replace(page, r"(?s)<(script|style)\b.*?</\1|<[^>]*>", " "))).otherwise(False)


def judge(pages: DataFrame, counts: DataFrame, rules: list[tuple[str, str]] = RULES, telling: list[str] = TELLING) -> DataFrame:
    """``pages`` (page_id, url, html) with host, path, the rule that fits (or null), the verdict and the classifier's ``log_odds``.

    ``counts`` (word, n) is the unigram model. Without a rule, a URL is blocked when its words speak
    for the blocked class; one without words, or a corpus without examples of both classes, is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parsed = tables.written(pages.select("page_id", host.alias("host"), path.alias("path"), told_by_text(F.col("html"), telling).alias("told")), "urls")
    names = parsed.select("host").distinct().select("host", F.explode(F.array_distinct(F.filter(F.split("host", r"[^\p{L}]+"), lambda x: x != ""))).alias("name"))
    names = tables.written(names, "names")
    words = segmented(names.select("name").distinct(), counts)
    by_host = tables.written(names.join(words, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words")), "hosts")
    in_path = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+"), F.lit(0))
    read = parsed.join(by_host, "host", "left").withColumn("words", F.concat(F.coalesce("host_words", F.array().cast("array<string>")), in_path))
    listed = F.array_intersect("words", F.array(*map(F.lit, telling)))
    read = read.withColumn("listed", listed).drop("host_words")

    # What a page teaches: all its words, unless a single telling word is all that speaks against it.
    taught = F.when(~F.col("told") & (F.size("listed") == 1), F.array_except("words", "listed")).otherwise(F.array_distinct("words"))
    examples = read.select((F.col("told") | (F.size("listed") > 0)).alias("bad"), taught.alias("taught"))
    # At most BUCKETS rows.
    learned = examples.select("bad", F.explode("taught").alias("word")).groupBy(bucket(F.col("word")).alias("bucket")).agg(
        F.sum(F.col("bad").cast("long")), F.sum((~F.col("bad")).cast("long"))).toArrow()
    seen = np.zeros((2, BUCKETS))
    seen[:, learned.column(0).to_numpy()] = [learned.column(1).to_numpy(), learned.column(2).to_numpy()]
    classes = dict(examples.groupBy("bad").count().collect())
    blocked, allowed = classes.get(True, 0), classes.get(False, 0)
    used = int((seen.sum(axis=0) > 0).sum())
    weights = np.log((seen[0] + 1) / (seen[0].sum() + used + 1)) - np.log((seen[1] + 1) / (seen[1].sum() + used + 1))
    told = pages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, telling))).alias("word")).select(bucket(F.col("word"))).toArrow()
    weights[np.unique(told.column(0).to_numpy())] += math.log(HEAD_START)
    prior = math.log(blocked / allowed) if blocked and allowed else -math.inf

    odds = lambda buckets: ((float(prior + weights[b].sum()) if len(b) else prior,) for b in buckets)
    scored = tables.with_computed(read.withColumn("buckets", F.transform(F.array_distinct("words"), bucket)), odds, ["buckets"], "log_odds double", keep=["page_id", "host", "path"])
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "log_odds")
