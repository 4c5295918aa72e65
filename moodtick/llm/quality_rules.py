"""Quality rules: base counts, and robust outliers among documents of one language and source.

Documents of a group (language, source) should look alike in a few transformed statistics. Their
location and scatter are estimated by the minimum covariance determinant: start from medians and
spreads, then repeatedly keep the part of the group nearest to the estimate and estimate again
from that part (concentration steps), so that outliers do not shape the estimate they are judged
by. A document is rejected when its Mahalanobis distance is too large.

Each step is one aggregation over the statistics of all documents; a group of any size is summed
in parts and never gathered. Small groups lean on the estimate over all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick import session
from moodtick.llm import tables
from moodtick.llm.words import to_bytes

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
GROUP = ["group_lang", "group_source"]
#: Transformed statistics, each with the least standard deviation it is judged by: one that is
#: zero for most documents has no scatter of its own. One repeated line moves the repeat statistics
#: of a short document far, so these get more room.
STATISTICS = {"x_length": 0.15, "x_symbols": 0.35, "x_lines": 0.7, "x_repeats": 0.7, "x_upper": 0.35, "x_marks": 0.35}
#: Squared distance beyond which a document is an outlier: the 0.9999 quantile of the chi-square
#: distribution with a degree of freedom for each of the six statistics.
MAX_DISTANCE = 27.856


def base_counts(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text; all zero for a null or empty one.

    ``word_chars``: code points in words; ``n_symbols``: characters of ``SYMBOLS``; ``n_dup_lines``:
    lines with a word that equal an earlier line; ``n_repeat_words``: words inside three-word windows
    found twice or more, the first included; ``n_upper``: letters A-Z; ``n_marks``: exclamation and
    question marks.
    """
    data = to_bytes(text)
    words = data.split()
    lines = Counter(line for line in data.split(b"\n") if line and not line.isspace()) if b"\n" in data else {}
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    seen = Counter(windows)
    if len(seen) < len(windows):
        after = 0  # the first word that no window has counted yet
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, after)
                after = i + 3
    joined = b"".join(words)
    chars = len(joined) - len(joined.translate(None, CONTINUATION))
    upper = len(joined) - len(joined.translate(None, UPPER))
    return (len(words), len(joined) - chars, len(data) - len(data.translate(None, SYMBOLS)),
            sum(lines.values()) - len(lines), repeated, upper, data.count(b"!") + data.count(b"?"))


CONTINUATION = bytes(range(0x80, 0xC0))
UPPER = bytes(range(65, 91))


def with_statistics(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` (lang, source, text) with base counts, ``base_failed``, the group and its statistics.

    Null languages and sources form groups of their own. All columns are kept by default; one that has
    the name of a column made here or by ``judge`` is replaced.
    """
    made = [*COUNTS, *GROUP, *STATISTICS, "base_failed", "center", "inverse", "distance", "kept"]
    keep = tables.others(documents, *made) if keep is None else keep
    counted = tables.with_computed(
        documents.withColumns({"group_lang": F.to_json(F.struct("lang")), "group_source": F.to_json(F.struct("source"))}),
        lambda texts: map(base_counts, texts), ["text"], ", ".join(f"{name} long" for name in COUNTS), keep=[*keep, *GROUP])
    words = F.greatest(F.col("n_words"), F.lit(1))
    log_share = lambda name, whole: F.log1p(100.0 * F.col(name) / whole)
    return counted.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "x_length": F.log1p(F.col("word_chars") / words),
        "x_symbols": log_share("n_symbols", words), "x_lines": log_share("n_dup_lines", words), "x_repeats": log_share("n_repeat_words", words),
        "x_upper": log_share("n_upper", F.greatest(F.col("word_chars"), F.lit(1))), "x_marks": log_share("n_marks", words),
    })


def distance(statistics: list[str]) -> Column:
    """Squared Mahalanobis distance of a row from the estimate in its columns ``center`` and ``inverse``."""
    p = len(statistics)
    away = [F.col(x) - F.col("center")[i] for i, x in enumerate(statistics)]
    return sum((F.col("inverse")[i * p + j] * away[i] * away[j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)), F.lit(0.0))


def moments(rows: DataFrame, by: list[str]) -> DataFrame:
    names = list(STATISTICS)
    sums = [F.sum(x).alias(f"s_{x}") for x in names]
    products = [F.sum(F.col(a) * F.col(b)).alias(f"p_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names) if i <= j]
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *sums, *products)


def estimates(summed: DataFrame, prior: DataFrame, prior_rows: int, stretch: float) -> DataFrame:
    """Location and inverse scatter of each group from its summed moments.

    The moments over all documents join in with the weight of ``prior_rows`` documents. The scatter
    of a trimmed part is too small by the factor ``stretch``.
    """
    names, floors = list(STATISTICS), np.array(list(STATISTICS.values()))

    def matrix(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        second = np.array([[row[f"p_{min(i, j)}_{max(i, j)}"] for j in range(len(names))] for i in range(len(names))])
        return row[[f"s_{x}" for x in names]].to_numpy(float) / row["n"], second / row["n"]

    everything = prior.toPandas()  # one row
    session.ship_library()

    def invert(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mean_all, second_all = matrix(everything.iloc[0])
        for part in groups:
            found = []
            for _, row in part.iterrows():
                own = row["n"] / (row["n"] + prior_rows)
                mean, second = (own * a + (1 - own) * b for a, b in zip(matrix(row), (mean_all, second_all)))
                scatter = stretch * (second - np.outer(mean, mean)) + np.diag(floors**2)
                found.append((*row[GROUP], mean.tolist(), np.linalg.inv(scatter).ravel().tolist()))
            yield pd.DataFrame(found, columns=[*GROUP, "center", "inverse"])

    return summed.mapInPandas(invert, "group_lang string, group_source string, center array<double>, inverse array<double>")


def fit(rows: DataFrame, kept_share: float = 0.75, steps: int = 3, prior_rows: int = 50) -> DataFrame | None:
    """Minimum-covariance-determinant estimate of each group of ``with_statistics`` rows.

    Documents that fail the base rules take no part. Returns a row for each group with ``center``
    and ``inverse``; None when no document takes part.
    """
    names = list(STATISTICS)
    usable = rows.where(~F.col("base_failed")).select(*GROUP, *names)
    middle = usable.groupBy(*GROUP).agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in names))
    spread = [F.greatest((F.col(x)[2] - F.col(x)[0]) / 1.35, F.lit(floor)) for x, floor in STATISTICS.items()]
    zero = F.lit(0.0)
    current = tables.written(middle.select(
        *GROUP, F.array(*(F.col(x)[1] for x in names)).alias("center"),
        F.array(*(1 / spread[i] ** 2 if i == j else zero for i in range(len(names)) for j in range(len(names)))).alias("inverse")), "scatter")
    if current.isEmpty():
        return None
    for _ in range(steps):
        near = usable.join(current, GROUP).withColumn("distance", distance(names)).drop("center", "inverse")
        limits = near.groupBy(*GROUP).agg(F.percentile_approx("distance", kept_share, 1000).alias("limit"))
        summed = tables.written(moments(near.join(limits, GROUP).where("distance <= limit"), GROUP), "moments")
        current = tables.written(estimates(summed, moments_of_all(summed), prior_rows, stretch=1 / kept_share), "scatter")
    return current


def moments_of_all(summed: DataFrame) -> DataFrame:
    return summed.agg(*(F.sum(x).alias(x) for x in summed.columns if x not in GROUP))


def judge(rows: DataFrame, estimate: DataFrame | None) -> DataFrame:
    """``with_statistics`` rows with ``distance`` and the verdict ``kept``.

    Kept are documents that pass the base rules and lie within ``MAX_DISTANCE`` of their group; a
    group without an estimate has no outliers.
    """
    known = rows.withColumns({"center": F.lit(None).cast("array<double>"), "inverse": F.lit(None).cast("array<double>")}) if estimate is None else rows.join(estimate, GROUP, "left")
    return known.withColumn("distance", distance(list(STATISTICS))).withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).drop("center", "inverse")
