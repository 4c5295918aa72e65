"""Words of a text, as every text operator here understands them.

A word is a run of characters other than the ASCII white space. ``bytes.split`` without an
argument cuts at exactly those characters, which makes it the fastest exact tokeniser here.
"""

from __future__ import annotations


def to_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for a null or blank text."""
    return to_bytes(text).split()


def lower_words_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased and every other character as it is."""
    return to_bytes(text).lower().split()
