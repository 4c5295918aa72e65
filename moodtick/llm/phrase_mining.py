"""Frequent phrases and how strongly their words belong together.

Phrases grow by set-oriented mining over persisted relations. An occurrence relation has a row
(place, group) for every occurrence of a frequent phrase of one length, sorted by place; places
count the words of a block of documents and skip one number between two pieces of text. Merging the
relation with itself at adjacent places gives all phrases that are one word longer. Groups are
counted over all blocks, and only the occurrences of frequent ones go on to the next length.

Blocks have a bounded size. A block hands in each of its groups once, with their number there, and
gets back the numbers of those that are frequent in the whole language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtick import session
from moodtick.llm import tables
from moodtick.llm.words import to_bytes

BLOCK_BYTES = 16 << 20
#: Blocks that a file holds at most: Spark writes and reads so few long rows of a file as one batch in memory.
FILE_BLOCKS = 4
#: Marks that end a piece of text, all written as the first of them, and A-Z in lower case.
MARKS = b",.;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(MARKS + bytes(range(65, 91)), b"," * len(MARKS) + bytes(range(97, 123)))
NO_LANGUAGE = "und"

#: A block of one language: its occurrences (the gaps between places are mostly 1 and take next to no room), and each group with its number of them. A group is a word, or two groups of the length before.
WORDS = "block long, lang string, gaps array<int>, slots array<int>, words array<string>, counts array<long>"
PHRASES = "block long, gaps array<int>, slots array<int>, lefts array<long>, rights array<long>, counts array<long>"


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def occurrences(documents: DataFrame) -> DataFrame:
    """The relation of single words, by blocks of the documents' (text, lang) in one language."""
    schema = arrow_schema(WORDS)

    def relation(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        slots: defaultdict[bytes, int] = defaultdict(count().__next__)
        slots[b","]  # takes number 0
        found = [np.fromiter(map(slots.__getitem__, to_bytes(text).translate(PLAIN).replace(b",", b" , ").split()), np.int32) for text in texts]
        numbers = np.concatenate([part for one in found for part in (one, np.zeros(1, np.int32))])
        places = np.nonzero(numbers)[0]
        return places, numbers[places] - 1, [word.decode("utf-8", "surrogatepass") for word in slots][1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in tables.blocks(batches, 0, BLOCK_BYTES):
            langs = block.column(1).to_pylist()
            texts = block.column(0).to_pylist()
            for lang in dict.fromkeys(langs):
                places, slots, words = relation([text for text, own in zip(texts, langs) if own == lang])
                row = {"block": number, "lang": lang, "gaps": np.diff(places, prepend=0), "slots": slots, "words": words, "counts": np.bincount(slots, minlength=len(words))}
                number += 1
                yield from pa.Table.from_pylist([row], schema=schema).to_batches()

    return documents.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")).mapInArrow(run, WORDS)


def extend(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """The relation of phrases one word longer, from that of a length and the numbers (block, slot, id) of its frequent groups."""
    schema = arrow_schema(PHRASES)

    def merge(block: pa.Table, known: pa.Table) -> pa.Table:
        if not block.num_rows or not known.num_rows:
            return schema.empty_table()
        gaps, slots = (block.column(name).combine_chunks().flatten().to_numpy() for name in ("gaps", "slots"))
        places = np.cumsum(gaps)
        ids = np.zeros(int(slots.max(initial=0)) + 1, np.int64)
        ids[known.column("slot").to_numpy()] = known.column("id").to_numpy()
        stays = ids[slots] > 0
        places, slots = places[stays], slots[stays]
        left = np.nonzero(places[1:] == places[:-1] + 1)[0]
        pairs, group, counts = np.unique(slots[left].astype(np.int64) * len(ids) + slots[left + 1], return_inverse=True, return_counts=True)
        first, second = np.divmod(pairs, len(ids))
        row = {"block": block.column("block")[0].as_py(), "gaps": np.diff(places[left], prepend=0), "slots": group, "lefts": ids[first], "rights": ids[second], "counts": counts}
        return pa.Table.from_pylist([row], schema=schema)

    return relation.select("block", "gaps", "slots").groupBy("block").cogroup(frequent.withColumnRenamed("block", "of_block").groupBy("of_block")).applyInArrow(merge, PHRASES)


def groups_of(relation: DataFrame, *keep: str, **parts: str) -> DataFrame:
    """A row (block, slot, count) for every group of every block, with what it is made of: columns of ``parts``, by their new names.

    Each is taken from its array in place. Zipped arrays would become an object for every group of a block at once.
    """
    numbered = relation.select("block", *keep, *parts, F.posexplode("counts").alias("slot", "count"))
    return numbered.select("block", *keep, "slot", *(F.get(name, F.col("slot")).alias(new) for name, new in parts.items()), "count")


def frequent_phrases(documents: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases (lang, phrase, length, n) of up to ``longest`` words that occur ``least`` times, and the words (lang, total) of each language."""
    session.ship_library()
    spark = documents.sparkSession
    relation, path = tables.written_to(occurrences(documents), "words", FILE_BLOCKS)
    groups = groups_of(relation, "lang", words="phrase")
    words = groups.groupBy("lang", "phrase").agg(F.sum("count").alias("n"))
    totals = tables.written(relation.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    number = (F.monotonically_increasing_id() + 1).alias("id")
    levels = [tables.written(words.where(F.col("n") >= least).select(number, "lang", "phrase", F.col("phrase").alias("last"), "n"), "phrases-1")]
    found = groups.join(levels[0], ["lang", "phrase"]).select("block", "slot", "id")
    for length in range(2, longest + 1):
        longer, next_path = tables.written_to(extend(relation, found), f"occurrences-{length}", FILE_BLOCKS)
        tables.remove(spark, path)  # all that was read from it is written
        relation, path = longer, next_path
        groups = groups_of(relation, lefts="left", rights="right")
        counted = groups.groupBy("left", "right").agg(F.sum("count").alias("n")).where(F.col("n") >= least)
        shorter = levels[-1]
        named = (counted.join(shorter.select(F.col("id").alias("left"), "lang", "phrase"), "left")
                 .join(shorter.select(F.col("id").alias("right"), "last"), "right"))
        levels.append(tables.written(named.select(number, "left", "right", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n"), f"phrases-{length}"))
        found = groups.join(levels[-1], ["left", "right"]).select("block", "slot", "id")
    tables.remove(spark, path)
    phrases = [level.select("lang", "phrase", F.lit(length).alias("length"), "n") for length, level in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, phrases), totals


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, share: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``documents`` has ``text`` and ``lang`` (null: "und"). Phrases are runs of 2 to ``longest`` words
    within a piece of text that occur ``least`` times. With ``a`` occurrences of the phrase, ``n`` words
    in the language, and ``l`` and ``r`` occurrences of the two parts of a cut, a cut scores
    floor(1000 a n / (l r)); the cut with the lowest score counts, the first of equal ones. A phrase
    goes if a longer one that holds it occurs at least ``share`` percent as often. Null and empty
    texts have no words. Ranks go by score, occurrences and phrase.
    """
    phrases, totals = frequent_phrases(documents, longest, least)
    words = F.split("phrase", " ")
    candidates = phrases.where("length > 1").withColumn("words", words)
    parts = phrases.select("lang", "phrase", "n")
    cuts = (candidates.select("lang", "phrase", "length", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
            .withColumn("head", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " "))
            .withColumn("tail", F.array_join(F.slice("words", F.col("cut") + 1, F.col("length") - F.col("cut")), " ")))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
              .join(totals.withColumnRenamed("total", "n"), "lang")
              .withColumn("score", F.expr("(1000BD * CAST(a AS DECIMAL(16)) * CAST(n AS DECIMAL(16))) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_w")).select("lang", "phrase", "a", "n", "_w.*")
    inner = F.expr("flatten(transform(sequence(2, length - 1), k -> transform(sequence(1, length - k + 1), i -> array_join(slice(words, i, k), ' '))))")
    around = (candidates.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    left = weakest.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
