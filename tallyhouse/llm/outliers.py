"""Quality rules and robust multivariate outliers of document statistics.

Every text is described by counts, and two plain rules reject texts that are too short or repeat
themselves. The other texts are compared with their peers of the same language and source: the
minimum-covariance-determinant estimate takes centre and spread from the most consistent part of a
group, so junk cannot widen its own tolerance, and texts far from the centre in Mahalanobis
distance are rejected. Few texts tell little about their group, so each group is estimated as if
it also held a fixed number of texts spread like the whole corpus. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.stages import write_stage

#: Part of a group that the estimate rests on.
SUPPORT = 0.75
#: Passes that re-select the most central part and estimate again.
STEPS = 4
#: Texts spread like the whole corpus that are added to each group's estimate.
CORPUS_WEIGHT = 50
#: Squared distance beyond which a text is rejected: the 99.9 % quantile of the chi-square
#: distribution with as many degrees of freedom as there are ``FEATURES``.
CUTOFF = 18.47
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
# Smallest spread of each feature. Most texts repeat no line and hold no symbol, which would leave
# no tolerance for the few that do so a little.
_LEAST_SPREAD = (0.1, 0.5, 0.5, 0.5)
# The central part is less spread than the group. For normal data with 4 dimensions, the variance of
# the central 75 % is this share of the whole.
_SHRINKAGE = 0.61

_SPACE = r"[\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\x0c\r"


def statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, plus ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in windows of three that occur twice or more in the text).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE))
    rows = docs.withColumn("_words", words)
    w = F.col("_words")
    # Windows as sorted (hash, place): equal ones stand side by side.
    seconds, thirds = F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), F.slice(w, 3, F.greatest(F.size(w), F.lit(1)))
    windows = F.zip_with(F.zip_with(w, seconds, lambda a, b: F.xxhash64(a, b)), thirds, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    placed = F.transform(windows, lambda h, i: F.when(h.isNotNull(), F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_windows", F.sort_array(F.filter(placed, lambda x: x.isNotNull())))
    s = F.col("_windows")
    after = F.concat(F.slice(s, 2, F.greatest(F.size(s), F.lit(1))), F.array(F.lit(None).cast("struct<h:bigint,i:int>")))
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), s)
    twice = F.zip_with(F.zip_with(s, after, lambda a, b: F.struct(a.alias("a"), F.coalesce(a["h"] == b["h"], F.lit(False)).alias("same"))), before,
                       lambda x, b: F.when(x["same"] | F.coalesce(x["a"]["h"] == b["h"], F.lit(False)), x["a"]["i"]))
    rows = rows.withColumn("_at", F.sort_array(F.filter(twice, lambda i: i.isNotNull())))
    at = F.col("_at")
    following = F.concat(F.slice(at, 2, F.greatest(F.size(at), F.lit(1))), F.array(F.lit(None).cast("int")))
    covered = F.aggregate(F.zip_with(at, following, lambda a, b: F.when(a.isNull(), 0).otherwise(F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))), F.lit(0), lambda x, y: x + y)
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != "")
    return rows.select(
        *[F.col(c) for c in docs.columns if c != "text"],
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(text, _BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )


def _features() -> list[Column]:
    """Statistics as rates per word, on scales where typical texts are about symmetric."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    # Counts of long texts vary less around their rate; the added constant keeps short ones calm.
    rate = lambda c: F.log((F.col(c) + 1.0) / (words + 100.0) * 100.0 + 1.0)
    return [F.log((F.col("word_chars") + 5.0) / (words + 1.0)), rate("n_symbols"), rate("n_dup_lines"), rate("n_repeat_words")]


def _feature_pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _moments(rows: DataFrame) -> DataFrame:
    """Per group: number of texts, mean of each feature and their covariance."""
    return rows.groupBy("peers").agg(
        F.count("*").alias("n"),
        *[F.avg(f).alias(f"mean_{i}") for i, f in enumerate(FEATURES)],
        *[(F.covar_pop(FEATURES[i], FEATURES[j]) / _SHRINKAGE).alias(f"cov_{i}{j}") for i, j in _feature_pairs()],
    )


def _estimate(moments: DataFrame) -> DataFrame:
    """Per group: centre and the Cholesky factor of the covariance, after ``CORPUS_WEIGHT`` texts with
    the moments of the group ``all`` have joined the group's own."""
    moments = write_stage(moments, "estimates")
    corpus = moments.where("peers = 'all'").first()
    if corpus is None:
        corpus = {c: 0.0 for c in moments.columns}
    own = F.col("n") / (F.col("n") + CORPUS_WEIGHT)
    blend = lambda c: own * F.col(c) + (1 - own) * F.lit(corpus[c])
    apart = [F.col(f"mean_{i}") - F.lit(corpus[f"mean_{i}"]) for i in range(len(FEATURES))]
    out = moments.select(
        "peers",
        *[blend(f"mean_{i}").alias(f"mean_{i}") for i in range(len(FEATURES))],
        *[(blend(f"cov_{i}{j}") + own * (1 - own) * apart[i] * apart[j]).alias(f"cov_{i}{j}") for i, j in _feature_pairs()],
    )
    for i, j in _feature_pairs():
        rest = F.col(f"cov_{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"low_{i}{k}") * F.col(f"low_{j}{k}")
        # What the features before leave of the variance is at least the least spread.
        value = F.sqrt(F.greatest(rest, F.lit(_LEAST_SPREAD[i] ** 2))) if i == j else rest / F.col(f"low_{j}{j}")
        out = out.withColumn(f"low_{i}{j}", value)
    return out.drop(*[f"cov_{i}{j}" for i, j in _feature_pairs()])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance from the group's centre, by forward substitution."""
    n = len(FEATURES)
    out = rows.join(estimates, "peers", "left")
    for i in range(n):
        rest = F.col(FEATURES[i]) - F.col(f"mean_{i}")
        for k in range(i):
            rest = rest - F.col(f"low_{i}{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", rest / F.col(f"low_{i}{i}"))
    return out.withColumn("distance", sum((F.col(f"z_{i}") ** 2 for i in range(1, n)), F.col("z_0") ** 2)).select(*rows.columns, "distance")


def judge(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Statistics of every row of ``docs (doc_id, text, lang, source, ...)`` with the verdict:
    ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    distance)``.

    ``base_failed`` marks texts of fewer than 50 words and those with more than half of their words
    in repeated windows. The others are ``kept`` unless their squared ``distance`` exceeds
    ``cutoff``; for texts that failed it is null. A null text has no words. Null languages and
    sources are values like others. Repeated rows count as often as they occur. An empty table gives an
    empty result.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = statistics(docs.select(F.col("doc_id").cast("long"), "text", "lang", "source"))
    counts = write_stage(counts.withColumn("base_failed", failed), "statistics")
    passed = counts.where(~F.col("base_failed"))
    described = passed.select("doc_id", F.to_json(F.struct("lang", "source")).alias("peers"), *[f.alias(name) for f, name in zip(_features(), FEATURES)])
    described = write_stage(described, "features")

    # The first centre is the median and the first spread that between the quartiles.
    every = described.unionByName(described.withColumn("peers", F.lit("all")))
    estimates = _estimate(_start(every))
    for _ in range(STEPS):
        near = _with_distance(every, estimates)
        bounds = near.groupBy("peers").agg(F.percentile_approx("distance", SUPPORT, 1000).alias("bound"))
        estimates = _estimate(_moments(near.join(bounds, "peers").where("distance <= bound")))
    judged = _with_distance(described, estimates).select("doc_id", "distance")
    judged = judged.groupBy("doc_id").agg(F.max("distance").alias("distance"))
    return (
        counts.join(judged, "doc_id", "left")
        .withColumn("distance", F.when(~F.col("base_failed"), F.col("distance")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"), "distance")
    )


def _start(rows: DataFrame) -> DataFrame:
    """Medians as centres, and spreads taken from the quartiles without any correlation."""
    quartiles = rows.groupBy("peers").agg(F.count("*").alias("n"), *[F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in FEATURES])
    spread = lambda f: (F.col(f)[2] - F.col(f)[0]) / 1.349
    return quartiles.select(
        "peers",
        "n",
        *[F.col(f)[1].alias(f"mean_{i}") for i, f in enumerate(FEATURES)],
        *[(spread(FEATURES[i]) ** 2 if i == j else F.lit(0.0)).alias(f"cov_{i}{j}") for i, j in _feature_pairs()],
    )
