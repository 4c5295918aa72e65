"""Coin dictionary, post tagging and coin display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coins and their aliases, in match priority order.
COIN_ALIASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("bitcoin", ("bitcoin", "btc", "₿")),
    ("ethereum", ("ethereum", "eth", "ether")),
    ("solana", ("solana", "sol")),
    ("dogecoin", ("dogecoin", "doge")),
    ("cardano", ("cardano", "ada")),
)

# Display names for the main coins; other keys are title-cased.
COIN_DISPLAY_NAMES = {"bitcoin": "Bitcoin", "ethereum": "Ethereum", "dogecoin": "Dogecoin"}

# Coins listed first in the dashboard, in this order.
PREFERRED_COIN_ORDER = ("bitcoin", "ethereum", "dogecoin")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coin_words(title: Column | str = "title", text: Column | str = "text") -> Column:
    """' title text ', lower-cased: the text that coin aliases are searched in."""
    return F.concat(
        F.lit(" "),
        F.lower(F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(text), F.lit("")))),
        F.lit(" "),
    )


def coin_from_words(subreddit: Column | str, words: Column | str,
                    aliases: tuple[tuple[str, tuple[str, ...]], ...] = COIN_ALIASES) -> Column:
    """First coin, in dictionary order, whose name equals the lower-cased forum
    or one of whose aliases stands between two spaces in ``words`` (see ``coin_words``)."""
    forum = F.lower(_col(subreddit))
    w = _col(words)
    tag = None
    for coin, names in aliases:
        hit = forum == F.lit(coin)
        for alias in names:
            hit = hit | w.contains(f" {alias} ")
        tag = F.when(hit, F.lit(coin)) if tag is None else tag.when(hit, F.lit(coin))
    return tag


def names_a_coin(subreddit: Column | str = "subreddit", title: Column | str = "title",
                 text: Column | str = "text",
                 aliases: tuple[tuple[str, tuple[str, ...]], ...] = COIN_ALIASES) -> Column:
    """True exactly when ``infer_coin`` gives a coin (false otherwise, never NULL).

    One pass of one pattern over the lower-cased words instead of one search
    per alias, so it is cheap enough to filter untagged posts at the scan.
    """
    names = [alias for _, group in aliases for alias in group]
    pattern = " (?:" + "|".join(f"\\Q{a}\\E" for a in names) + ") "
    forum = F.coalesce(F.lower(_col(subreddit)).isin([coin for coin, _ in aliases]), F.lit(False))
    return forum | coin_words(title, text).rlike(pattern)


def infer_coin(subreddit: Column | str = "subreddit", title: Column | str = "title",
               text: Column | str = "text",
               aliases: tuple[tuple[str, tuple[str, ...]], ...] = COIN_ALIASES) -> Column:
    """First coin, in dictionary order, whose name equals the lower-cased forum
    or one of whose aliases stands between two spaces in ' title text '.

    Only U+0020 delimits, so '$btc', 'btc,' or 'btc' before a newline do not
    match.  The whole text is searched.  NULL when nothing matches.
    """
    return coin_from_words(subreddit, coin_words(title, text), aliases)


# Leading or trailing white space, Unicode-aware (tabs, no-break and ideographic spaces included).
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def coin_key(coin: Column | str = "coin") -> Column:
    """Coin text with outer white space removed, lower-cased."""
    return F.lower(F.regexp_replace(_col(coin), _OUTER_SPACE, ""))


def title_case(text: Column | str) -> Column:
    """Capitalise each run of letters and lower-case the rest of it
    ('usd-coin' -> 'Usd-Coin', 'shiba inu' -> 'Shiba Inu')."""
    runs = F.regexp_extract_all(_col(text), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cap = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.array_join(cap, "")


def coin_display(key: Column | str = "coin_key") -> Column:
    """Display name: the fixed name of a main coin, else the key with '_' as a
    space and each run of letters capitalised."""
    k = _col(key)
    names = F.create_map(*[x for kv in COIN_DISPLAY_NAMES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.coalesce(F.try_element_at(names, k), title_case(F.regexp_replace(k, "_", " ")))


def preferred_position(key: Column | str = "coin_key") -> Column:
    """1-based position among the preferred coins, NULL for other coins."""
    return F.nullif(F.array_position(F.array(*[F.lit(c) for c in PREFERRED_COIN_ORDER]), _col(key)), F.lit(0))
