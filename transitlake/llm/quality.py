"""Quality rules whose cutoffs carry a guarantee against false rejection.

Plain text counts catch the clear cases. For the rest, a small classifier on
the same counts scores every document, and labelled documents that it never
saw choose one cutoff per stratum: the highest score below which exact
binomial bounds still prove that few good documents fall. A stratum's
classifier learns from the other strata, so all of its own labels are left to
prove its cutoff. Cutoffs are tried in a fixed order up to the first failure,
so only the strata share the error level; the guarantee holds for all at once.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import by_slices, settled

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]
#: Score steps between which cutoffs are tried; none lies above even odds.
STEPS = 200
#: Strata are dealt into so many groups at most; each group has a classifier of its own.
GROUPS = 8

_space = bytes(range(9, 14)) + b" "
_marks = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_capitals = bytes(range(65, 91))
_continuation = bytes(range(128, 192))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of words found at least twice, the first place included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, until = Counter(windows), 0, 0
    for at, words_here in enumerate(windows):
        if times[words_here] > 1:
            covered += at + window - max(at, until)
            until = at + window
    return covered


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all zero without words."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]

    def count(of: bytes) -> int:
        return len(text) - len(text.translate(None, of))

    return (len(words), len(text) - count(_space + _continuation), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), count(_marks), count(_capitals))


def counted(text: Column) -> Column:
    """``text_counts`` of a text column as a struct."""
    sliced = by_slices(lambda texts: pa.StructArray.from_arrays(
        [pa.array(c, pa.int64()) for c in np.array(
            [text_counts(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS)).T], names=COUNTS))

    def run(texts: pa.Array) -> pa.Array:
        return sliced(texts)

    return F.arrow_udf(run, ", ".join(f"{c} long" for c in COUNTS))(text.cast("binary"))


def _features() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.col("n_symbols") / words, F.col("n_marks") / words, F.col("n_capitals") / words,
            F.col("n_dup_lines") / words, F.col("n_repeat_words") / words, F.col("word_chars") / words,
            F.log(words)]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last is the intercept."""
    mean, spread = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.clip((x - mean) / spread, -8, 8), np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        curve = (z * (p * (1 - p))[:, None]).T @ z / len(z) + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, z.T @ (p - y) / len(z) + ridge * w)
    return np.concatenate([mean, spread, w])


def _score(model: np.ndarray) -> Column:
    features = _features()
    n = len(features)
    mean, spread, weights = model[:n], model[n:2 * n], model[2 * n:]
    total = F.lit(float(weights[-1]))
    for f, m, s, w in zip(features, mean, spread, weights):
        scaled = F.least(F.greatest((f - float(m)) / float(s), F.lit(-8.0)), F.lit(8.0))
        total = total + scaled * float(w)
    return 1 / (1 + F.exp(-total))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Exact chance of at most ``k`` hits in ``n`` tries of chance ``p``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    return min(1.0, sum(map(math.exp, logs)))


def certified_cutoff(good: dict[int, int], risk: float, error: float) -> int:
    """The highest step below which at most a share ``risk`` of good documents falls.

    ``good`` counts the good holdout documents by score step. A cutoff counts
    as proven if so few of them falling below it would have at most the
    chance ``error`` under a larger share. Zero, which rejects nothing, if
    none is proven.
    """
    total, below, best = sum(good.values()), 0, 0
    for step in range(1, STEPS // 2 + 1):
        below += good.get(step - 1, 0)
        if below >= risk * total or binomial_at_most(below, total, risk) > error:
            break
        best = step
    return best


def proving_strata(good: dict[str, int], risk: float, error: float) -> list[str]:
    """The strata with enough good holdout documents to prove a cutoff when they share ``error``.

    Only numbers of documents decide, never scores, so the others take no part of the error.
    """
    chosen: list[str] = []
    for stratum in sorted(good, key=lambda s: (-good[s], s)):
        if (1 - risk) ** good[stratum] > error / (len(chosen) + 1):
            break
        chosen.append(stratum)
    return chosen


def dealt_strata(sizes: dict[str, int]) -> list[list[str]]:
    """Strata in at most ``GROUPS`` groups, each next largest one in the smallest group."""
    groups: list[list[str]] = [[] for _ in range(min(GROUPS, len(sizes)))]
    for stratum in sorted(sizes, key=lambda s: (-sizes[s], s)):
        min(groups, key=lambda g: sum(sizes[s] for s in g)).append(stratum)
    return groups


def judge_quality(documents: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05,
                  fit_rows: int = 20_000) -> DataFrame:
    """Text counts and the verdict of every document.

    ``documents`` needs ``doc_id``, ``text`` and ``lang`` (the stratum; null is
    one of its own), ``labels`` needs ``doc_id`` and ``quality`` (0 or 1; rows
    with a null count for nothing, and repeated ids once, as poor if one row says so). Each group of strata is scored by a
    classifier fitted on the labelled documents of all other groups, about
    ``fit_rows`` of each at most, chosen by a hash of the id; its own choose the
    cutoffs. A group with over two thirds of the labels, or without both classes
    elsewhere, gives half of its own to the classifier and keeps the other half.

    Returns ``doc_id``, ``COUNTS``, ``stratum``, ``score``, ``base_failed``
    (under 50 words, or over half of the words in repeated windows) and
    ``kept``. A null text counts as empty. Without labels for both classes, or
    in a stratum with too few to prove a cutoff, only the base rule rejects.
    """
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), counted(F.col("text")).alias("c"))
    rows = settled(rows.select("doc_id", "stratum", "c.*"), "text-counts")
    rows = rows.withColumn("base_failed", (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    once = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("y"))
    known = rows.where("not base_failed").join(once, "doc_id").dropDuplicates(["doc_id"])
    known = settled(known.withColumn("side", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(2))), "labelled-counts")
    sizes = {r["stratum"]: r["count"] for r in known.groupBy("stratum").count().collect()}
    groups = dealt_strata(sizes)
    totals = [sum(sizes[s] for s in g) for g in groups]

    def by_group(values: list[Column], other: Column) -> Column:
        for strata, value in zip(groups, values):
            other = F.when(F.col("stratum").isin(strata), value).otherwise(other)
        return other

    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(place < by_group([F.lit(fit_rows / n) for n in totals], F.lit(0.0))).select(
        by_group([F.lit(n) for n in range(len(groups))], F.lit(-1)).alias("group"), "side", "y",
        F.array(*_features()).alias("x")).orderBy(F.xxhash64("doc_id"), "doc_id", "y").toPandas()
    if sample["y"].nunique() < 2:
        return rows.withColumn("score", F.lit(1.0)).withColumn("kept", ~F.col("base_failed"))
    x, y = np.array(sample["x"].tolist()), sample["y"].to_numpy(float)
    scores, held_out = [], []
    for n, total in enumerate(totals):
        fit = (sample["group"] != n).to_numpy()
        halved = total > 2 * (sum(totals) - total) or len(set(y[fit])) < 2
        if halved:
            fit = (sample["side"] == 0).to_numpy()
        scores.append(_score(fit_logistic(x[fit], y[fit])) if len(set(y[fit])) == 2 else F.lit(1.0))
        held_out.append(F.col("side") == 1 if halved else F.lit(True))
    score = by_group(scores, _score(fit_logistic(x, y)))
    held = known.where((F.col("y") == 1) & by_group(held_out, F.lit(False))).groupBy(
        "stratum", F.floor(score * STEPS).cast("int").alias("step")).count().collect()
    strata: dict[str, dict[int, int]] = {}
    for stratum, at, count in held:
        strata.setdefault(stratum, {})[at] = count
    proving = proving_strata({s: sum(good.values()) for s, good in strata.items()}, risk, error)
    cutoffs = {s: certified_cutoff(strata[s], risk, error / len(proving)) / STEPS for s in proving}
    pairs = [F.lit(v) for item in cutoffs.items() for v in item]
    cutoff = F.coalesce(F.create_map(*pairs)[F.col("stratum")], F.lit(0.0)) if pairs else F.lit(0.0)
    rows = rows.withColumn("score", score)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= cutoff))
