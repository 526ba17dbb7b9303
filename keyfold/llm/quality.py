"""Text quality learnt from trusted good texts and unlabelled ones.

No bad examples are needed. The share of good texts among the unlabelled is
estimated first; then a logistic model minimises the non-negative unbiased risk:
the unlabelled texts' loss as bad ones, less what the good ones among them
account for, is never allowed below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import stored

POSITIVES = 6000       # trusted texts learnt from at most
UNLABELLED = 12000     # unlabelled texts learnt from at most
STEPS = 1500
BATCH = 1024
RIDGE = 1e-4

# Bytes by the role they play: letters by case, digits, space, line end, and the marks that tell prose from debris.
_MARKS = {10: 4, 44: 5, 46: 6, 33: 7, 63: 7, 58: 8, 59: 8, 39: 8, 34: 8, 124: 9, 35: 10, 36: 10, 37: 10, 38: 10, 42: 10,
          60: 11, 62: 11, 61: 11, 123: 11, 125: 11, 47: 12, 92: 12, 95: 12, 64: 12}
ROLES = 16
_ROLE = np.array([_MARKS.get(b, 0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b == 32
                             else 13 if b >= 128 else 14 if b < 32 else 15) for b in range(256)], np.int64)


def features(text: str | None) -> np.ndarray:
    """How often each two roles follow each other, and how much of the text repeats itself."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    role = _ROLE[np.frombuffer(raw, np.uint8)]
    pairs = np.bincount(role[:-1] * ROLES + role[1:], minlength=ROLES * ROLES) if len(role) > 1 else np.zeros(ROLES * ROLES)
    words, lines = raw.lower().split(), [x for x in raw.split(b"\n") if x]
    n = max(1, len(words))
    runs = len(set(zip(words, words[1:], words[2:])))
    own = [np.log1p(len(words)) / 10, len(set(words)) / n, runs / max(1, len(words) - 2), len(set(lines)) / max(1, len(lines)),
           np.log1p(len(raw) / n) / 5, min(len(lines) / n * 10, 3.0)]
    return np.concatenate([np.sqrt(pairs / max(1, len(raw) - 1)), own, [not words]]).astype(np.float32)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Probability of being good, per row."""
        return 1 / (1 + np.exp(-np.clip(((x - self.mean) / self.scale) @ self.weights + self.bias, -30, 30)))


def _minimise(good: np.ndarray, mixed: np.ndarray, prior: float | None, seed: int = 1) -> tuple[np.ndarray, float]:
    """Logistic weights by Adam: of the non-negative risk, or without a prior of good against mixed texts."""
    rng = np.random.default_rng(seed)
    theta, first, second = np.zeros(good.shape[1] + 1), 0.0, 0.0
    squash = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, STEPS + 1):
        p, u = good[rng.integers(0, len(good), BATCH)], mixed[rng.integers(0, len(mixed), BATCH)]
        zp, zu = p @ theta[:-1] + theta[-1], u @ theta[:-1] + theta[-1]
        as_good, as_bad, mixed_bad = (squash(zp) - 1) / len(p), squash(zp) / len(p), squash(zu) / len(u)   # slopes of the losses
        if prior is None:
            gp, gu = as_good, mixed_bad
        elif np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean() >= 0:
            gp, gu = prior * (as_good - as_bad), mixed_bad
        else:   # the bad texts' risk fell below zero: step back from it
            gp, gu = prior * as_bad, -mixed_bad
        slope = np.append(gp @ p + gu @ u, gp.sum() + gu.sum()) + RIDGE * np.append(theta[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta = theta - 0.02 * (1 - step / (STEPS + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among mixed ones, from scores that tell the two apart.

    Above any score, the mixed texts hold at least the share of good ones times the
    part of the good above it. The least ratio over all scores, with an allowance
    for small numbers, is therefore the estimate.
    """
    at = np.quantile(good, np.linspace(0.02, 0.8, 40))
    above = lambda x: (x[None, :] >= at[:, None]).mean(axis=1)
    slack = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(good)) + 1 / np.sqrt(len(mixed)))
    best = int(np.argmin((above(mixed) + slack) / above(good)))
    return float(np.clip(above(mixed)[best] / above(good)[best], 0.02, 0.98))


def fit(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame, key: str = "doc_id", text: str = "text",
        positives: int = POSITIVES, mixed: int = UNLABELLED) -> QualityModel:
    """Learn from the texts of ``docs`` whose keys are in ``trusted`` and in ``unlabelled``.

    Samples of ``positives`` and ``mixed`` texts at most, picked by a hash of their
    key, bound what reaches the driver. Without trusted texts everything scores 0.5.
    """
    ids = [k.where(F.col(key).isNotNull()).select(F.col(key).alias("id")).distinct().orderBy(F.xxhash64(F.lit(i), "id"), "id").limit(n)
           .withColumn("good", F.lit(bool(i))) for i, k, n in ((1, trusted, positives), (0, unlabelled, mixed))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("id"), b.column("good"), pa.array([features(t.as_py()).tobytes() for t in b.column("text")], pa.binary())],
                                             ["id", "good", "x"])

    picked = stored(ids[0].unionByName(ids[1]), "sample")   # bounded by the sample sizes
    kind = picked.schema["id"].dataType.simpleString()
    rows = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id").select("id", "good", "text")
            .mapInArrow(run, f"id {kind}, good boolean, x binary").collect())
    rows.sort(key=lambda r: (r["id"], r["x"]))
    good, other = (np.array([np.frombuffer(r["x"], np.float32) for r in rows if r["good"] == g]) for g in (True, False))
    size = len(features(""))
    if not len(good) or not len(other):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0, 0.5)
    mean, scale = other.mean(axis=0), other.std(axis=0) + 0.01
    good, other = (good - mean) / scale, (other - mean) / scale
    weights, _ = _minimise(good, other, None)
    prior = estimate_prior(good @ weights, other @ weights)
    return QualityModel(mean, scale, *_minimise(good, other, prior), prior)


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every row: the probability that the text is good. Null texts score as empty ones."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 1024):
                rows = b.slice(at, 1024)
                x = np.array([features(t.as_py()) for t in rows.column(1)])
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model(x).astype(float))], ["id", "score"])

    return (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, score double")
            .withColumnRenamed("id", key))
