"""Packing token pieces into as few sequences as possible with a grouping genetic algorithm.

Documents are encoded and cut into pieces no longer than a sequence. Pieces are dealt into blocks
of bounded size, and each block is packed by islands: populations of packings that evolve apart.
A packing is a grouping of pieces into bins. Crossover injects the well-filled bins of one parent
into the other whole, removes the bins that then hold a piece twice, and places the displaced
pieces by best fit. Between epochs every island sends its elite to the next one; the best packing
of all islands is the result.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick import session
from moodtick.llm import tables
from moodtick.llm.token_words import byte_letters
from moodtick.llm.words import to_bytes

CAPACITY = 2048
BLOCK_PIECES = 8192
SEPARATOR = b" \x01 "
#: A comma or full stop after a letter a-z. The mark comes first, so that a search skips to the next one.
AFTER_LETTER = re.compile(rb"[.,](?<=[a-z].)")
#: Words of letters that the tokenizer neither changes nor cuts before it merges their bytes.
PLAIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
#: Encoded words that a worker remembers; it starts anew when they are more.
REMEMBERED = 400_000


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    The tokenizer ignores case, drops white space and never joins tokens across it, nor across a
    letter and a comma or full stop. So words are lower-cased, parted from these marks, encoded once
    and remembered. New words of plain letters are merged right away, others are encoded together,
    between separators with an id of their own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge, self.letters = self.tokenizer.model.tokenize, byte_letters()
        self.known: dict[bytes, bytes] = {}
        (self.separator,) = self.ids(SEPARATOR)

    def ids(self, data: bytes) -> np.ndarray:
        text = data.decode("utf-8", "replace")
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: Iterable[bytes]) -> None:
        mixed = []
        for word in words:
            if word.isalpha() or PLAIN.fullmatch(word.decode("utf-8", "replace")):
                written = word.decode("latin-1").translate(self.letters)
                self.known[word] = array("I", [token.id for token in self.merge(written)]).tobytes()
            else:
                mixed.append(word)
        joined = [w for w in mixed if b"\x01" not in w]
        for start in range(0, len(joined), 2000):
            part = joined[start : start + 2000]
            ids = self.ids(SEPARATOR.join(part))
            cuts = np.concatenate([[-1], np.nonzero(ids == self.separator)[0], [len(ids)]])
            data = ids.tobytes()
            self.known.update((w, data[4 * (a + 1) : 4 * b]) for w, a, b in zip(part, cuts.tolist(), cuts[1:].tolist()))
        self.known.update((w, self.ids(w).tobytes()) for w in mixed if b"\x01" in w)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [AFTER_LETTER.sub(rb" \g<0>", to_bytes(text).lower()).split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def token_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The pieces (doc_id, piece, start, length, ids) of ``documents`` (doc_id, text).

    A document is its token ids followed by id 0, so a null or empty text has one piece of one
    token. Longer documents than ``capacity`` are cut every ``capacity`` tokens. ``start`` counts
    the document's tokens before the piece; ``ids`` holds little-endian unsigned 32-bit ids.
    ``tokenizer`` is the path of a tokenizer file that every executor can read; by default
    ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut(texts: list[str | None]):
        encoder = tables.lasting(("word encoder", path), lambda: Encoder(path))
        for data in encoder.encode(texts):
            data += bytes(4)
            yield ([{"piece": i, "start": i * capacity, "length": len(part) // 4, "ids": part}
                    for i, part in enumerate(data[a : a + 4 * capacity] for a in range(0, len(data), 4 * capacity))],)

    cutted = tables.with_computed(documents, cut, ["text"], "pieces array<struct<piece: int, start: long, length: long, ids: binary>>", keep=["doc_id"])
    return cutted.select("doc_id", F.inline("pieces"))


def best_fit(lengths: np.ndarray, pieces: np.ndarray, bins: np.ndarray, room: list[int], capacity: int) -> None:
    """Places ``pieces`` in the fullest bin that takes each, longest first; opens new bins as needed.

    ``room`` lists the free tokens of each bin. A bit for each amount of room that some bin has
    makes the search for the best one a matter of integer arithmetic.
    """
    by_room: dict[int, list[int]] = {}
    some = 0
    for number, free in enumerate(room):
        by_room.setdefault(free, []).append(number)
        some |= 1 << free
    for piece in pieces[np.argsort(-lengths[pieces], kind="stable")].tolist():
        need = int(lengths[piece])
        fits = some >> need
        if fits:
            free = need + (fits & -fits).bit_length() - 1
            number = by_room[free].pop()
            if not by_room[free]:
                some ^= 1 << free
        else:
            free, number = capacity, len(room)
            room.append(capacity)
        left = free - need
        room[number] = left
        bins[piece] = number
        by_room.setdefault(left, []).append(number)
        some |= 1 << left


def crossover(lengths: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, draw: np.random.Generator) -> np.ndarray:
    """A packing with well-filled bins of ``other`` injected into ``one``."""
    fill = np.bincount(other, lengths)
    chosen = (fill >= np.quantile(fill, draw.uniform(0.2, 0.8))) & (draw.random(len(fill)) < 0.7)
    injected = chosen[other]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[injected]] = True  # these hold an injected piece a second time
    own = np.bincount(one, lengths)
    broken |= (own < capacity) & (draw.random(len(own)) < 0.3)  # some poorly filled bins are dissolved too
    stays = ~injected & ~broken[one]
    child = np.full(len(lengths), -1, np.int64)
    child[injected] = np.unique(other[injected], return_inverse=True)[1]
    child[stays] = np.unique(one[stays], return_inverse=True)[1] + chosen.sum()
    placed = child >= 0
    room = (capacity - np.bincount(child[placed], lengths[placed], minlength=0)).astype(int).tolist()
    best_fit(lengths, np.nonzero(~placed)[0], child, room, capacity)
    return child


def cost(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first; then bins that are full or empty rather than half full."""
    fill = np.bincount(bins, lengths) / capacity
    return len(fill), -float((fill**2).sum())


def evolve(lengths: np.ndarray, elites: list[np.ndarray], seed: int, capacity: int, size: int = 4, generations: int = 6) -> np.ndarray:
    """The best packing of an island after some generations, starting from the elites it got."""
    draw = np.random.default_rng(seed)
    people = list(elites)
    while len(people) < size:
        fresh, room = np.full(len(lengths), -1, np.int64), []
        late = draw.random(len(lengths)) < 0.15 * len(people)  # the first packing is plain best fit
        best_fit(lengths, np.nonzero(~late)[0], fresh, room, capacity)
        best_fit(lengths, np.nonzero(late)[0], fresh, room, capacity)
        people.append(fresh)
    least = -(-int(lengths.sum()) // capacity)
    ranked = sorted(((cost(lengths, p, capacity), i, p) for i, p in enumerate(people)), key=lambda x: x[:2])
    for generation in range(generations):
        if ranked[0][0][0] == least:
            break
        one, other = draw.choice(size, 2, replace=False)
        child = crossover(lengths, ranked[one][2], ranked[other][2], capacity, draw)
        ranked = sorted([*ranked, (cost(lengths, child, capacity), size + generation, child)], key=lambda x: x[:2])[:size]
    return ranked[0][2]


def pack(pieces: DataFrame, capacity: int = CAPACITY, islands: int = 3, epochs: int = 2) -> DataFrame:
    """``pieces`` (length from 1 to ``capacity``, any other columns) with ``sequence_id`` and ``offset``.

    Pieces of a sequence lie side by side from offset 0. The pieces are written to a table first,
    because their places must refer to the same rows when a task runs again.
    """
    session.ship_library()
    rows = tables.written(pieces.withColumn("piece_row", F.monotonically_increasing_id()), "pieces")
    blocks = -(-rows.count() // BLOCK_PIECES)
    state = "block long, island int, rows array<long>, lengths array<int>, bins array<int>"

    def found(islands_seen: pd.DataFrame, island: int, seed: int) -> pd.DataFrame:
        first = islands_seen.iloc[0]
        lengths = np.asarray(first["lengths"], np.int64)
        elites = [np.asarray(bins, np.int64) for bins in islands_seen["bins"] if bins is not None]
        best = evolve(lengths, elites, seed, capacity)
        return pd.DataFrame([{"block": first["block"], "island": i % islands, "rows": first["rows"], "lengths": first["lengths"], "bins": best.astype(np.int32)} for i in (island, island + 1)])

    def epoch(number: int):
        return lambda key, part: found(part, int(key[1]), int(key[0]) * 1000 + int(key[1]) * 10 + number)

    def place(part: pd.DataFrame) -> pd.DataFrame:
        lengths = np.asarray(part["lengths"].iloc[0], np.int64)
        best = min((np.asarray(bins, np.int64) for bins in part["bins"]), key=lambda bins: cost(lengths, bins, capacity))
        order = np.argsort(best, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        first = np.searchsorted(best[order], best[order])
        return pd.DataFrame({"piece_row": np.asarray(part["rows"].iloc[0])[order], "sequence_id": (int(part["block"].iloc[0]) << 32) + best[order], "offset": starts - starts[first]})

    dealt = rows.select("piece_row", F.col("length").cast("int").alias("length"), F.pmod(F.xxhash64("piece_row"), F.lit(max(1, blocks))).alias("block"))
    gathered = dealt.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("piece_row", "length"))).alias("members"))
    current = gathered.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.col("members.piece_row").alias("rows"),
                              F.col("members.length").alias("lengths"), F.lit(None).cast("array<int>").alias("bins"))
    for number in range(epochs):
        current = current.groupBy("block", "island").applyInPandas(epoch(number), state)
    places = current.groupBy("block").applyInPandas(place, "piece_row long, sequence_id long, offset long")
    return rows.join(places, "piece_row").drop("piece_row")
