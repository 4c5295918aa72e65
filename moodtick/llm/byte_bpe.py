"""Byte-level BPE, encoding and decoding, with vectorised pre-tokenisation.

Where a token of the split pattern starts depends on the characters before it only through a small
automaton. Each character is a function from state to state, and composing such functions is
associative, so a scan over arrays finds the state before every character of many texts at once,
without a regular expression. The slices between starts are merged by rank and remembered.

The automaton is that of the common pattern with contractions, runs of letters, numbers or other
characters with one leading space, and white space:
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import regex
from pyspark.sql import DataFrame

from moodtick import session
from moodtick.llm import tables

#: Code points with the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: States after a character: inside white space, after the space that leads a run, inside a run of
#: letters, numbers or others, one or two letters before a contraction ends, and where a token must end.
INSIDE, LEAD, LETTERS, NUMBERS, OTHERS, ONE_LEFT, TWO_LEFT, ENDED = range(8)
#: Characters by what they can do. Space and break are the last white space before another character.
WHITE, SPACE, BREAK, LETTER, NUMBER, OTHER, SHORT, LONG, BORDER = range(9)
RUNS = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, WHITE: INSIDE}
REMEMBERED = 300_000
ROW = 64


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of a kind, and whether a token starts at it."""
    if kind == BORDER:
        return ENDED, True
    if state in (ONE_LEFT, TWO_LEFT):
        return (ENDED if state == ONE_LEFT else ONE_LEFT), False
    if kind in (SHORT, LONG):
        if state in (LEAD, OTHERS):
            return OTHERS, False
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    if kind in (SPACE, BREAK):
        return (LEAD if kind == SPACE else ENDED), True
    return RUNS[kind], state not in (LEAD, RUNS[kind])


def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tables.lasting(("split automaton",), make_automaton)


def make_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that runs of characters can amount to (the first nine: one character, then none),
    the number of each composition, and whether a token starts at each kind after each state."""
    functions = [tuple(step(s, kind)[0] for s in range(8)) for kind in range(9)]
    functions = list(dict.fromkeys([*functions, tuple(range(8))]))
    number = {f: i for i, f in enumerate(functions)}
    for f in functions:  # grows while it is read
        for g in functions[:9]:
            if (h := tuple(g[s] for s in f)) not in number:
                number[h] = len(functions)
                functions.append(h)
    after = np.array(functions, np.uint8)
    code = lambda f: f.astype(np.int64) @ (8 ** np.arange(8))
    order = np.argsort(code(after))
    composed = order[np.searchsorted(code(after)[order], code(after[np.arange(len(after))[None, :, None], after[:, None, :]]))]
    return after, composed.astype(np.uint16), np.array([[step(s, kind)[1] for kind in range(9)] for s in range(8)])


def known_kinds() -> np.ndarray:
    """The kind of every code point met so far; BORDER for the others."""
    return tables.lasting(("character kinds",), white_space_only)


def white_space_only() -> np.ndarray:
    found = np.full(0x110000, BORDER, np.uint8)
    found[WHITE_SPACE] = WHITE
    return found


def kinds(points: np.ndarray) -> np.ndarray:
    """WHITE, LETTER, NUMBER or OTHER for each code point, looking at no other."""
    known = known_kinds()
    for point in np.unique(points[known[points] == BORDER]).tolist():
        character = chr(point)
        known[point] = LETTER if regex.match(r"\p{L}", character) else NUMBER if regex.match(r"\p{N}", character) else OTHER
    return known[points]


def states_before(kind: np.ndarray) -> np.ndarray:
    """The automaton's state before each character: a scan of rows side by side, then of the rows' ends."""
    functions, composed, _ = automaton()
    none = int(np.nonzero((functions == np.arange(8)).all(axis=1))[0][0])

    def scan(values: np.ndarray) -> np.ndarray:
        if len(values) <= 1:
            return values
        rows = np.full((-(-len(values) // ROW), ROW), none, np.uint16)
        rows.ravel()[: len(values)] = values
        columns = np.ascontiguousarray(rows.T)
        for i in range(1, ROW):
            columns[i] = composed[columns[i - 1], columns[i]]
        ahead = np.concatenate([[none], scan(columns[-1])[:-1]])
        return composed[ahead, columns].T.ravel()[: len(values)]

    single = np.array([int(np.nonzero((functions == [step(s, k)[0] for s in range(8)]).all(axis=1))[0][0]) for k in range(9)], np.uint16)
    after = functions[scan(single[kind]), ENDED]
    return np.concatenate([[ENDED], after[:-1]])


def split(texts: list[str]) -> list[list[str]]:
    """The slices of each text that the pattern matches, in order."""
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    borders = np.cumsum([len(t) + 1 for t in texts]) - 1
    kind = kinds(points)
    kind[borders] = BORDER
    following = np.append(kind[1:], BORDER)
    last = (kind == WHITE) & (following != WHITE) & (following != BORDER)
    kind[last] = np.where(points[last] == 32, SPACE, BREAK)
    for at in np.nonzero(points[:-1] == 39)[0].tolist():
        if joined[at + 1] in "stmd":
            kind[at] = SHORT
        elif joined[at + 1 : at + 3] in ("re", "ve", "ll"):
            kind[at] = LONG
    starts = np.nonzero(automaton()[2][states_before(kind), kind])[0]
    slices = [joined[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(joined)])]
    ends = np.searchsorted(starts, borders).tolist()  # a border is a slice of its own
    return [slices[a:b] for a, b in zip([0, *(e + 1 for e in ends)], ends)]


class Coder:
    """Encodes and decodes by a file of ranks: a line for each token with its bytes in base 64 and its id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.known: dict[str, bytes] = {}
        size = max(self.ranks.values()) + 1
        by_id = [b""] * size
        for token, rank in self.ranks.items():
            by_id[rank] = token
        self.lengths = np.array(list(map(len, by_id)), np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(by_id), np.uint8)
        pairs = {(a, b): rank for token, rank in self.ranks.items() for i in range(1, len(token))
                 if (a := self.ranks.get(token[:i])) is not None and (b := self.ranks.get(token[i:])) is not None}
        keys = np.array([a * size + b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.size, self.pairs, self.joined = size, np.append(keys[order], size * size), np.append(np.array(list(pairs.values()), np.int32)[order], np.int32(size))

    def merge(self, word: bytes) -> list[int]:
        """Joins the neighbours with the lowest rank, the leftmost first, until none has one."""
        if word in self.ranks:
            return [self.ranks[word]]
        size, ranks = len(word), self.ranks
        after, before = list(range(1, size + 2)), list(range(-1, size + 1))
        queue = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, start, middle, end = heapq.heappop(queue)
            if after[start] != middle or after[middle] != end:
                continue
            after[start], after[middle], before[end] = end, 0, start
            for a, b in ((before[start], start), (start, end)):
                if a >= 0 and b < size and (rank := ranks.get(word[a : after[b]])) is not None:
                    heapq.heappush(queue, (rank, a, b, after[b]))
        found, at = [], 0
        while at < size:
            found.append(ranks[word[at : after[at]]])
            at = after[at]
        return found

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair of tokens joins to, or the number of tokens if to none."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.joined[at], np.int32(self.size))

    def learn(self, words: list[str]) -> None:
        """Merges and remembers new words: short ones side by side, a matrix for each length in bytes."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode("utf-8", "surrogatepass")
            by_length.setdefault(len(data), []).append((word, data))
        single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        for length, group in by_length.items():
            if length > ROW:
                self.known.update((word, np.array(self.merge(data), np.int32).tobytes()) for word, data in group)
                continue
            names = np.array([word for word, _ in group], object)
            tokens = single[np.frombuffer(b"".join(data for _, data in group), np.uint8).reshape(-1, length)]
            ranks = self.rank_of(tokens[:, :-1], tokens[:, 1:])
            while len(tokens):
                width = tokens.shape[1]
                at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(tokens), np.int64)
                best = ranks[np.arange(len(ranks)), at] if width > 1 else np.full(len(tokens), self.size, np.int32)
                ready = best == self.size
                data = tokens[ready].tobytes()
                self.known.update((word, data[4 * width * i : 4 * width * (i + 1)]) for i, word in enumerate(names[ready].tolist()))
                names, tokens, ranks, at, best = (x[~ready] for x in (names, tokens, ranks, at, best))
                row, column = np.arange(len(at)), np.arange(width - 1)
                tokens = np.where(column <= at[:, None], tokens[:, :-1], tokens[:, 1:])
                tokens[row, at] = best
                ranks = np.where(column[:-1] < at[:, None], ranks[:, :-1], ranks[:, 1:])
                for some, first in ((at > 0, at - 1), (at < width - 2, at)):
                    r, c = row[some], first[some]
                    ranks[r, c] = self.rank_of(tokens[r, c], tokens[r, c + 1])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = split([text or "" for text in texts])
        self.learn([word for word in set().union(*parts) if word not in self.known])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in parts]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token starts in the text."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of all tokens, each gathered to its offset."""
        if not len(ids):
            return b""
        shift = self.first[ids] - offsets
        return self.data[np.repeat(shift, self.lengths[ids]) + np.arange(offsets[-1] + self.lengths[ids[-1]])].tobytes()


def ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(documents: DataFrame, ranks: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``documents`` (text) with ``ids`` and ``offsets``, the byte at which each token starts.

    A null or empty text has no tokens. Strings of special tokens are ordinary text. ``ranks`` is the
    path of a rank file that every executor can read; by default ``byte_bpe_multi_50k.tiktoken`` in
    the folder named by TOKENIZER_DIR.
    """
    path, made = ranks_path(ranks), []

    def rows(texts: list[str | None]):
        if not made:
            made.append(Coder(path))
        return ((ids, made[0].offsets(ids).astype(np.int32)) for ids in made[0].encode(texts))

    return tables.with_computed(documents, rows, ["text"], "ids array<int>, offsets array<int>", keep)


def decode(encoded: DataFrame, ranks: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``encoded`` (ids, offsets) with ``decoded``, the bytes of the tokens."""
    session.ship_library()
    path, made = ranks_path(ranks), []

    def rows(ids: list, offsets: list):
        if not made:
            made.append(Coder(path))
        return ((made[0].decode(np.asarray(a, np.int64), np.asarray(b, np.int64)),) for a, b in zip(ids, offsets))

    return tables.with_computed(encoded, rows, ["ids", "offsets"], "decoded binary", keep)
