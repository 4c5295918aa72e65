"""Stand-in sentiment model: a fixed word list scored with native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that count for and against a coin.
POSITIVE_WORDS = ("bullish", "rally", "gains")
NEGATIVE_WORDS = ("bearish", "crash", "scam")
# Only this many leading characters (code points) of a body are scored.
MAX_SCORED_CHARS = 512


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _token_regex(words) -> str:
    """Matches a word that is a whole run of a-z letters: a token of the split on [^a-z]+.

    Most characters begin no word and are passed over by their first test alone.
    """
    begins = "".join(sorted({word[0] for word in words}))
    return f"(?=[{begins}])(?<![a-z])(?:" + "|".join(words) + ")(?![a-z])"


def lexicon_counts(text: Column | str, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS,
                   max_chars: int = MAX_SCORED_CHARS) -> tuple[Column, Column]:
    """Counts of positive and negative tokens among the a-z runs of the lower-cased
    first ``max_chars`` characters.

    One native regex count per list (no per-token lambda): a word matches only
    where it is not touched by another a-z letter, i.e. where it is a whole token.
    """
    head = F.lower(F.substring(F.coalesce(_col(text), F.lit("")), 1, max_chars))
    pos = F.regexp_count(head, F.lit(_token_regex(positive)))
    neg = F.regexp_count(head, F.lit(_token_regex(negative)))
    return pos, neg


def lexicon_score(text: Column | str, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS,
                  max_chars: int = MAX_SCORED_CHARS) -> Column:
    """(p - n) / (p + n), or 0.0 with no hits; NULL and blank text score 0.0."""
    p, n = lexicon_counts(text, positive, negative, max_chars)
    return score_from_counts(p, n)


def score_from_counts(positive: Column | str, negative: Column | str) -> Column:
    """(p - n) / (p + n) from the two token counts, or 0.0 with no hits."""
    p, n = _col(positive), _col(negative)
    return F.when(p + n == 0, F.lit(0.0)).otherwise((p - n).cast("double") / (p + n).cast("double"))


def sign_label(score: Column | str) -> Column:
    """'positive', 'negative' or 'neutral' by the sign of a post score."""
    s = _col(score)
    return F.when(s > 0, F.lit("positive")).when(s < 0, F.lit("negative")).otherwise(F.lit("neutral"))
