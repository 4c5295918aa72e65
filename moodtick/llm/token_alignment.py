"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut a text (with one space before it) into tokens whose bytes follow each other. A
byte offset where both end a token closes a group: the tokens of both sides since the last such
offset cover the same bytes, and every one of one side is linked with every one of the other. The
offsets are found by intersecting the keys of two dictionaries from a token's end to its number.

Neither tokenizer joins tokens across a space that follows other than white space, so groups never
span two words: each distinct word is aligned once and remembered.

How many documents hold a pair of ids linked is a statistic of all documents. Documents are dealt
into blocks of bounded size. A block hands in each of its pairs once, with the number of its
documents that hold it, and gets back the totals of its own pairs only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from moodtick import session
from moodtick.llm import tables
from moodtick.llm.token_words import WordTokens, byte_letters, tokenizer_path, words_of

#: Bytes of text whose documents form a block.
BLOCK_BYTES = 8 << 20
#: Words that a worker remembers; it starts anew when they are more.
REMEMBERED = 300_000
#: The number that holds counts of tokens of both sides.
SIDE = 1 << 32


class Aligner:
    """Groups and links of words, by a byte-level tokenizer file and a sentence-piece model."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece

        self.words = WordTokens(byte_level)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = self.words.tokenizer.get_vocab(with_added_tokens=False)
        self.first = {number: bytes(byte_of[ord(c)] for c in token) for token, number in vocabulary.items() if all(ord(c) in byte_of for c in token)}
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.second = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("\u2581", " ").encode() for i in range(model.get_piece_size())]
        self.first_size, self.second_size = {i: len(data) for i, data in self.first.items()}, list(map(len, self.second))
        self.decimal = list(map(str, range(max(max(self.first) + 1, len(self.second)))))
        self.known: dict[str, tuple[str, bytes, int] | None] = {}

    def pieces_of(self, words: list[str]) -> list[list[int]]:
        """Sentence-piece ids of words with one space before each; the model adds that space, but not to an empty text."""
        start = len(self.model.encode("a"))
        return [ids if word else self.model.encode("a ")[start:] for word, ids in zip(words, self.model.encode(words, num_threads=1))]

    def spelled(self, first: Iterable[int], second: Iterable[int], words: Iterable[str]) -> bool:
        """Whether the tokens of both sides spell the words, each with a space before it."""
        data = "".join([f" {word}" for word in words]).encode()
        return b"".join(map(self.first.__getitem__, first)) == data == b"".join(map(self.second.__getitem__, second))

    def align(self, words: list[str], first: list[list[int]], second: list[list[int]]) -> None:
        """Remembers each word's groups as text, its linked pairs and its numbers of tokens.

        The words are aligned as one text, in which each of them ends a group.
        """
        one, two = list(chain.from_iterable(first)), list(chain.from_iterable(second))
        ends = {end: i for i, end in enumerate(accumulate(map(self.first_size.__getitem__, one)), 1)}
        other = {end: i for i, end in enumerate(accumulate(map(self.second_size.__getitem__, two)), 1)}
        common = sorted(ends.keys() & other.keys())
        cuts = np.array([(0, 0), *((ends[end], other[end]) for end in common)])
        starts, stops = cuts[:-1].T.tolist(), cuts[1:].T.tolist()
        a, b = list(map(self.decimal.__getitem__, one)), list(map(self.decimal.__getitem__, two))
        texts = [f"{a[i]}|{b[j]}" if k - i == l - j == 1 else f"{','.join(a[i:k])}|{','.join(b[j:l])}" for i, j, k, l in zip(*starts, *stops)]

        # Every token of a slice's first side with every one of its second side.
        wide, high = np.diff(cuts, axis=0).T
        group = np.repeat(np.arange(len(texts)), wide * high)
        within = np.arange(len(group)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        links = np.array(one, np.int64)[cuts[group, 0] + within // high[group]] * SIDE + np.array(two, np.int64)[cuts[group, 1] + within % high[group]]
        data = links.tobytes()

        closed = np.searchsorted(cuts[:, 0], np.cumsum(list(map(len, first)))).tolist()
        link_ends = (8 * np.concatenate([[0], np.cumsum(wide * high)])[closed]).tolist()
        for word, x, y, g, h, k, l in zip(words, first, second, [0, *closed], closed, [0, *link_ends], link_ends):
            self.known[word] = ";".join(texts[g:h]), data[k:l], len(x) + SIDE * len(y)

    def learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        for start in range(0, len(new), 4096):
            some = new[start : start + 4096]
            self.words.learn(some)
            found = [(word, memoryview(self.words.known[word]).cast("I").tolist(), second) for word, second in zip(some, self.pieces_of(some))]
            if not self.spelled(chain.from_iterable(x for _, x, _ in found), chain.from_iterable(x for *_, x in found), some):
                self.known.update(dict.fromkeys(some))
                found = [(word, x, y) for word, x, y in found if self.spelled(x, y, [word])]
            if found:
                self.align(*map(list, zip(*found)))
            self.words.forget()  # the words are known here now

    def documents(self, texts: list[str | None]) -> Iterator[tuple[str, np.ndarray, int, int, int]]:
        """For each text its groups, linked pairs and numbers of first tokens, second tokens and groups.

        A null or empty text has none, and neither has one whose tokens do not spell it.
        """
        split = [words_of(f". {text}")[1:] if text else [] for text in texts]
        self.learn(set().union(*split))
        for words in split:
            found = list(map(self.known.__getitem__, words))
            if not found or None in found:
                yield "", np.empty(0, np.int64), 0, 0, 0
                continue
            groups, links, sizes = zip(*found)
            text, size = ";".join(groups), sum(sizes)
            yield text, np.frombuffer(b"".join(links), np.int64), size % SIDE, size // SIDE, text.count(";") + 1


ALIGNED = "block long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, slots array<int>, times array<int>, pairs array<long>, held array<int>"


def aligned(documents: DataFrame, keep: list[str], byte_level: str, pieces: str, texts: bool = False) -> DataFrame:
    """Groups and links of every document; ``slots`` are places in the pairs of its block, which the block's first row holds."""
    session.ship_library()
    source = documents.select("text", F.struct(*keep).alias("document"))
    schema = T.StructType([source.schema["document"], *T.StructType.fromDDL(ALIGNED).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = tables.lasting(("aligner", byte_level, pieces), lambda: Aligner(byte_level, pieces))
        for number, block in enumerate(tables.blocks(batches, 0, BLOCK_BYTES)):
            rows = []
            for start in range(0, block.num_rows, tables.SLICE_ROWS):
                for text, *found in aligner.documents(block.column(0).slice(start, tables.SLICE_ROWS).to_pylist()):
                    rows.append((text if texts else None, sha256(text.encode()).hexdigest() if text else "", *found))
            groups, digests, links, *sizes = zip(*rows)
            n_links = np.array([len(x) for x in links])
            pairs, slot = np.unique(np.concatenate(links), return_inverse=True)
            # Each pair of a document once, with the number of its links there.
            keys, times = np.unique(np.repeat(np.arange(len(rows)), n_links) * max(1, len(pairs)) + slot, return_counts=True)
            owner, slot = np.divmod(keys, max(1, len(pairs)))
            offsets = pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (slot, times)]
            once = [pa.array([values.tolist(), *[None] * (len(rows) - 1)], kind) for values, kind in
                    ((pairs, pa.list_(pa.int64())), (np.bincount(slot, minlength=len(pairs)), pa.list_(pa.int32())))]
            columns = [block.column(1), pa.array([TaskContext.get().partitionId() << 32 | number] * len(rows)), *map(pa.array, sizes), pa.array(n_links),
                       pa.array(groups, pa.string()), pa.array(digests), *lists, *once]
            yield from pa.table(columns, names=arrow.names).cast(arrow).combine_chunks().to_batches()

    return source.mapInArrow(run, schema)


def align(documents: DataFrame, keep: list[str] | None = None, byte_level: str | None = None, pieces: str | None = None, texts: bool = False) -> DataFrame:
    """``documents`` (text and any other columns) with their groups and links.

    The result has ``document``, a struct of the columns ``keep`` (all by default), so that no name
    clashes; the numbers of tokens by both tokenizers, of groups and of links; ``groups`` (ids as
    "a1,a2|b1;a3|b2,b3") if ``texts`` is true, and its SHA-256. A link's count is the number of
    documents that hold its pair of ids linked: ``n_best`` counts the links with the highest count of
    their first id, ``count_sum`` adds up the counts. A text that is null or empty, or whose tokens
    do not spell it, has zeros and empty strings.
    """
    files = tokenizer_path(byte_level), tokenizer_path(pieces, "piece_bpe_32k.model")
    rows = tables.written(aligned(documents, documents.columns if keep is None else keep, *files, texts), "aligned")
    held = rows.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("slot", "_p")).select("block", "slot", F.col("_p.pairs").alias("pair"), F.col("_p.held").alias("held"))
    totals = held.groupBy("pair").agg(F.sum("held").alias("n")).withColumn("first_id", F.shiftright("pair", 32))
    # At most one row for each id of the second tokenizer meets in a group.
    highest = totals.groupBy("first_id").agg(F.max("n").alias("highest"))
    counts = held.join(totals.join(highest, "first_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair").select(F.col("block").alias("of_block"), "slot", "n", "best")

    own = rows.drop("pairs", "held")
    result = T.StructType([*(field for field in own.schema if field.name not in ("block", "slots", "times")), *T.StructType.fromDDL("n_best long, count_sum long").fields])
    arrow = to_arrow_schema(result)

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        size = known.num_rows
        n, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        places = known.column("slot").to_numpy()
        n[places], best[places] = known.column("n").to_numpy(), known.column("best").to_numpy()
        slots = block.column("slots").combine_chunks()
        ends = np.cumsum(slots.value_lengths().to_numpy())
        at, times = slots.flatten().to_numpy(), block.column("times").combine_chunks().flatten().to_numpy()
        sums = [np.diff(np.concatenate([[0], np.cumsum(values[at] * times)])[ends], prepend=0) for values in (best, n)]
        return pa.table([*(block.column(name) for name in arrow.names[:-2]), *map(pa.array, sums)], names=arrow.names).cast(arrow)

    return own.groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(score, result)
