"""Language-model scores by a hierarchical Pitman-Yor process, for perplexity.

A word depends on the whole word before it: each word is a context with a restaurant of its own, and
all contexts share the restaurant of the whole corpus as their parent. That one falls back on an even
choice among the known words and one unknown word. Who sits where is sampled by Gibbs sweeps of the
Chinese restaurant process, and the predictive probabilities of several sweeps are averaged.

Pairs of words are counted within a batch of texts before they are shuffled. A pair that only one
batch has, and at most once, has a table of its own for certain, so it takes no part in the sweeps and
is scored where it is. What a sweep needs of both words is joined to the pairs, so no machine holds
the vocabulary.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from moodtick import session
from moodtick.llm import tables
from moodtick.llm.words import lower_words_of

#: The word that ends every text; no word has it. It is also the context of a text's first word.
END = b""
STRENGTH = 1.0


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables that serve each dish after its customers were seated one by one.

    ``opening`` is the weight of a new table: (strength + discount * tables) * probability of the
    dish in the parent. From the 16th customer on, as many as a sixteenth of those seated sit down
    at the same odds, so a dish with any number of customers takes few steps.
    """
    seated, tables_of = np.minimum(customers, 1), np.minimum(customers, 1)
    waiting = np.nonzero(customers > 1)[0]
    while len(waiting):
        now, open_now = seated[waiting], tables_of[waiting]
        some = np.minimum(customers[waiting] - now, np.maximum(1, now // 16))
        odds = opening[waiting] / (opening[waiting] + now - discount * open_now)
        tables_of[waiting] += draw.binomial(some, odds)
        seated[waiting] += some
        waiting = waiting[seated[waiting] < customers[waiting]]
    return tables_of


def pack(ids: np.ndarray) -> bytes:
    """Compressed 32-bit numbers after their count: all lowest bytes first, which are the least alike."""
    return len(ids).to_bytes(8, "little") + pa.compress(ids.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], 4 * int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def pairs_in(texts: pa.Table, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The distinct pairs of a batch as word << 32 | word before, which pair each token is, how often learned texts have each, and the texts' lengths.

    ``end`` is the number of ``END``.
    """
    ids = [unpack(x.as_py()) for x in texts.column("tokens")]
    sizes = [len(x) for x in ids]
    joined = np.concatenate(ids).astype(np.int64)
    before = np.concatenate([[end], joined[:-1]])  # every text ends with END
    codes, place = np.unique(joined << 32 | before, return_inverse=True)
    learned = np.repeat(np.array(texts.column("learn").to_pylist(), bool), sizes)
    return codes, place, np.bincount(place[learned], minlength=len(codes)), sizes


def numbered(documents: DataFrame, learn: str) -> DataFrame:
    """A row for each text with its word numbers, and one for each word of a batch with its count.

    Numbers hold within a batch, where ``END`` is 0. Counts cover the texts for which the boolean column ``learn`` is true.
    """
    session.ship_library()
    key = documents.schema["doc_id"].dataType
    kinds = [pa.int64(), to_arrow_type(key), pa.bool_(), pa.binary(), pa.int32(), pa.binary(), pa.int64()]
    names = ["batch", "doc_id", "learn", "tokens", "number", "word", "n"]

    def rows(known: dict[str, pa.Array], size: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([known[name].cast(kind) if name in known else pa.nulls(size, kind) for name, kind in zip(names, kinds)], names)

    def run(batches):
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches, first):
            numbers: dict[bytes, int] = {END: 0}
            unseen = count(1)
            ids = []
            for text in batch.column(1):
                words = lower_words_of(text.as_py())
                words.append(END)
                numbers.update((word, next(unseen)) for word in set(words) if word not in numbers)
                ids.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            yield rows({"batch": pa.array([number] * len(ids)), "doc_id": batch.column(0), "learn": batch.column(2), "tokens": pa.array([pack(x) for x in ids], pa.binary())}, len(ids))
            words = list(numbers)
            n = np.bincount(np.concatenate([np.empty(0, np.int32), *(x for x, known in zip(ids, batch.column(2).to_pylist()) if known)]), minlength=len(words))
            for start in range(0, len(words), 1 << 16):
                part = words[start : start + (1 << 16)]
                yield rows({"batch": pa.array([number] * len(part)), "number": pa.array(np.arange(start, start + len(part))), "word": pa.array(part, pa.binary()), "n": pa.array(n[start : start + len(part)])}, len(part))

    declared = f"batch long, doc_id {key.simpleString()}, learn boolean, tokens binary, number int, word binary, n long"
    return tables.written(documents.select("doc_id", "text", learn).mapInArrow(run, declared), "numbered")


def pairs_of(texts: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs of every batch: its code there, the ids of the word and of its context, and the learned count."""
    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        ids = words.column("id").to_numpy()[np.argsort(words.column("number").to_numpy())]
        codes, _, n, _ = pairs_in(texts, 0)
        return pa.table({"batch": pa.repeat(texts.column("batch")[0], len(codes)), "code": codes, "word": ids[codes >> 32], "context": ids[codes & 0xFFFFFFFF], "n": n})

    session.ship_library()
    return texts.groupBy("batch").cogroup(words.groupBy("of_batch")).applyInArrow(run, "batch long, code long, word long, context long, n long")


def seated(rows: DataFrame, customers: str, opening: str, discount: float, seed: int) -> DataFrame:
    """``rows`` with the column ``seats``: a new draw of the tables for ``customers``."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema if f.name not in ('seats', opening))}, seats long"
    kept = [name for name in rows.columns if name not in ("seats", opening)]

    def run(batches):
        for number, batch in enumerate(batches):
            draw = np.random.default_rng([seed, TaskContext.get().partitionId(), number])
            drawn = seat(batch.column(customers).to_numpy(), batch.column(opening).to_numpy(), discount, draw)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(drawn, pa.int64())], [*kept, "seats"])

    session.ship_library()
    return rows.mapInArrow(run, schema)


def discount_of(once: int, twice: int) -> float:
    """The usual estimate from the numbers of words with one and with two customers, within sensible bounds."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def scores(documents: DataFrame, learn: str, burn_in: int = 1, samples: int = 2) -> DataFrame:
    """Scores of ``documents`` (doc_id, text) by a model of those whose boolean column ``learn`` is true.

    Returns doc_id, n_tokens (words and the end), n_known (tokens that the learned texts have),
    train_tokens, base_score (log10 by counts plus one) and score (log10 by this model). A null text
    is empty and has its end only.
    """
    rows = numbered(documents, learn)
    texts = rows.where("tokens is not null").select("batch", "doc_id", "learn", "tokens")
    uses = rows.where("word is not null").select(F.col("batch").alias("of_batch"), "number", "word", "n")
    vocabulary = tables.written(uses.groupBy("word").agg(F.sum("n").alias("n")).withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    words = tables.written(uses.drop("n").join(vocabulary, "word").select("of_batch", "number", "id"), "words")
    pairs = tables.written(pairs_of(texts, words), "pairs")
    counted = tables.written(pairs.groupBy("word", "context").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("batches")).where("n > 0"), "counts")
    tokens, types = (int(x or 0) for x in vocabulary.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first())
    low = discount_of(*counted.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    alone = (F.col("n") == 1) & (F.col("batches") == 1)
    tables_by = lambda seats, side, name: seats.groupBy(F.col(side).alias("id")).agg(F.sum("seats").alias(name))
    single = counted.where(alone).withColumn("seats", F.lit(1))
    fixed = tables.written(vocabulary.select("id", "n").join(tables_by(single, "word", "sent_alone"), "id", "left").join(tables_by(single, "context", "opened_alone"), "id", "left").na.fill(0), "vocabulary")
    seats, current = counted.where(~alone).select("word", "context", "n", F.lit(1).cast("long").alias("seats"), F.array().cast("array<long>").alias("drawn")), None
    known, high, own = fixed.select("id", "n", F.array().cast("array<long>").alias("opened_at"), F.array().cast("array<double>").alias("parent_at")), None, types
    for number in range(burn_in + samples + 1):
        # The parent's customers are the tables of all contexts; it is seated anew after every sweep.
        state = fixed.select("id", "sent_alone", "opened_alone").join(tables_by(seats, "word", "sent"), "id", "left").join(tables_by(seats, "context", "opened"), "id", "left").na.fill(0)
        state = state.select("id", (F.col("sent") + F.col("sent_alone")).alias("sent"), (F.col("opened") + F.col("opened_alone")).alias("opened"), F.lit((STRENGTH + (high or 0.5) * own) / (types + 1)).alias("opening"))
        if high is None:
            high = discount_of(*state.agg(F.count_if(F.col("sent") == 1), F.count_if(F.col("sent") == 2)).first())
        state = tables.written(seated(state, "sent", "opening", high, 2 * number), "parent")
        sent, own = (int(x or 0) for x in state.agg(F.sum("sent"), F.sum("seats")).first())
        parent = (F.col("sent") - high * F.col("seats") + (STRENGTH + high * own) / (types + 1)) / (STRENGTH + sent)
        state = state.select("id", "opened", parent.alias("parent"))
        if number > burn_in:
            known = known.join(state, "id").select("id", "n", F.concat("opened_at", F.array("opened")).alias("opened_at"), F.concat("parent_at", F.array("parent")).alias("parent_at"))
            seats = seats.withColumn("drawn", F.concat("drawn", F.array("seats")))
        if number < burn_in + samples:
            opening = (STRENGTH + low * F.col("opened")) * F.col("parent")
            ready = seats.join(state.select(F.col("id").alias("word"), "parent"), "word").join(state.select(F.col("id").alias("context"), "opened"), "context")
            seats, new = tables.written_to(seated(ready.withColumn("opening", opening).drop("parent", "opened"), "n", "opening", low, 2 * number + 1), "seats")
            if current:
                tables.remove(documents.sparkSession, current)
            current = new

    # Words come with their contexts' tables and the parent's probabilities, pairs with their own tables.
    about = words.join(known, "id").select("of_batch", F.col("number").cast("long").alias("code"), "n", F.col("opened_at").alias("seats"), F.col("parent_at").alias("parent"))
    about = about.unionByName(pairs.select("batch", "code", "word", "context").join(seats.select("word", "context", "n", "drawn"), ["word", "context"]).select(
        F.col("batch").alias("of_batch"), "code", "n", F.col("drawn").alias("seats"), F.lit(None).cast("array<double>").alias("parent")))
    key = documents.schema["doc_id"].dataType
    kind = to_arrow_type(key)

    def add_up(texts: pa.Table, about: pa.Table) -> pa.Table:
        about = about.combine_chunks()
        of_word = about.column("parent").is_valid()
        words, shared = about.filter(of_word).sort_by("code"), about.filter(about.column("parent").is_null())
        lists = lambda table, name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, samples)
        n, opened, parent = words.column("n").to_numpy(), lists(words, "seats"), lists(words, "parent")
        codes, place, customers, sizes = pairs_in(texts, 0)
        seats = np.repeat(customers[:, None], samples, 1)  # none or one, unless the pair is shared
        at = np.searchsorted(codes, shared.column("code").to_numpy())
        customers[at], seats[at] = shared.column("n").to_numpy(), lists(shared, "seats")
        word, context = codes >> 32, codes & 0xFFFFFFFF
        chance = (customers[:, None] - low * seats + (STRENGTH + low * opened[context]) * parent[word]) / (STRENGTH + n[context])[:, None]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        sums = [np.add.reduceat(values[place], starts) for values in ((n[word] > 0).astype(np.int64), np.log10((n[word] + 1) / (tokens + types + 1)), np.log10(chance.mean(1)))]
        return pa.Table.from_arrays([texts.column("doc_id").cast(kind), *map(pa.array, (np.array(sizes, np.int64), *sums))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    session.ship_library()
    summed = texts.groupBy("batch").cogroup(about.groupBy("of_batch")).applyInArrow(
        add_up, f"doc_id {key.simpleString()}, n_tokens long, n_known long, base_score double, score double")
    return summed.withColumn("train_tokens", F.lit(tokens).cast("long"))
