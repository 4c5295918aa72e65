"""Byte-level BPE by the ``tokenizers`` library, word by word, for texts of any length.

A byte-level tokenizer never joins tokens across a space that follows other than white space. So a
text is cut before every such space, and each distinct word is encoded once and remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np

#: Words that a worker remembers; when they are more, it keeps those in use.
REMEMBERED = 600_000
#: Parts of words that are encoded in one call.
TOGETHER = 256
AFTER_SPACE = re.compile(r" (?<=\s )")
CUT = re.compile(r" (?<=\S )")
#: Places inside a word where no token crosses: between a letter or digit and a mark or line end,
#: and behind a single line end. Words that differ in what follows them share their parts.
INNER_CUT = re.compile(r"(?<=[^\W_])(?=[.,\n])|(?<=\S\n)(?=[^\W_])")


def words_of(text: str) -> list[str]:
    """The words between the spaces at which ``text`` may be cut; each but the first had one space before it."""
    return CUT.split(text) if AFTER_SPACE.search(text) else text.split(" ")


def tokenizer_path(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or else the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, int]:
    """The character by which a byte-level vocabulary writes each byte: itself if visible in Latin-1, else the next from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (byte for byte in range(256) if byte not in visible)
    return {byte: byte for byte in visible} | {byte: 256 + i for i, byte in enumerate(hidden)}


class WordTokens:
    """Token ids as little-endian unsigned 32-bit numbers. Strings of special tokens are plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_padding()  # parts encoded together keep their own lengths
        self.merger = Tokenizer(self.tokenizer.model)
        letters = byte_letters()
        self.letters = np.array([letters[byte] for byte in range(256)], "<u2")
        # No text has the byte 255, so its letter keeps apart what is merged together, unless the vocabulary lacks it.
        letter = chr(letters[255])
        self.gap = self.merger.token_to_id(letter) if [token for token in self.merger.get_vocab() if letter in token] == [letter] else None
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def merged(self, parts: list[str], before: str = "") -> Iterator[tuple[str, bytes]]:
        """Parts and their ids with ``before`` in front of each. Letters with at most one space before them are never cut further, so a call merges many."""
        for start in range(0, len(parts), TOGETHER):
            some = parts[start : start + TOGETHER]
            data = (before + f"\0{before}".join(some)).encode().replace(b"\0", b"\xff")
            written = self.letters[np.frombuffer(data, np.uint8)].tobytes().decode("utf-16-le")
            ids = np.array(self.merger.encode_batch_fast([written], add_special_tokens=False)[0].ids, "<u4")
            data, gaps = ids.tobytes(), (4 * np.nonzero(ids == self.gap)[0]).tolist()
            yield from zip(some, [data[a:b] for a, b in zip([0, *(gap + 4 for gap in gaps)], [*gaps, len(data)])])

    def encoded(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Any parts and their ids."""
        for start in range(0, len(parts), TOGETHER):
            some = parts[start : start + TOGETHER]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            yield from ((part, array("I", one.ids).tobytes()) for part, one in zip(some, found))

    def learn_parts(self, parts: set[str]) -> None:
        """Encodes parts of words as they stand."""
        new = parts.difference(self.parts)
        plain = [part for part in new if part.removeprefix(" ").isalpha()] if self.gap is not None else []
        self.parts.update(self.merged(plain))
        self.parts.update(self.encoded(list(new.difference(plain))))

    def learn(self, words: Collection[str]) -> None:
        """Encodes ``words``, each with a space before it."""
        if len(self.known) > REMEMBERED:
            self.known = {word: self.known[word] for word in words if word in self.known}
            self.parts.clear()
        known, stems, cut = self.known, {}, {}
        for word in words:
            if word not in known:
                stem = word.rstrip(".,")
                if self.gap is not None and stem.isalpha():
                    stems[word] = stem
                else:
                    cut[word] = INNER_CUT.split(f" {word}")
        known.update(self.merged(list(set(stems.values()).difference(known)), " "))
        ends = {word: word[len(stem) :] for word, stem in stems.items() if len(word) > len(stem)}
        self.learn_parts(set(chain(ends.values(), *cut.values())))
        part = self.parts.__getitem__
        known.update((word, known[stems[word]] + part(end)) for word, end in ends.items())
        known.update((word, b"".join(map(part, parts))) for word, parts in cut.items())

    def forget(self) -> None:
        """Forgets the words, for callers that keep their own; parts stay until they are more than the words remembered."""
        self.known.clear()
        if len(self.parts) > REMEMBERED:
            self.parts.clear()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; none for a null or empty one."""
        split = [words_of(text or "") for text in texts]
        first = [words.pop(0) for words in split]
        self.learn(set().union(*split))
        self.learn_parts(set(first))
        return [self.parts[start] + b"".join(map(self.known.__getitem__, words)) for start, words in zip(first, split)]
