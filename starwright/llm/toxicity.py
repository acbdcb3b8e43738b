"""Toxic passages as maximum-scoring segments of token log-odds.

Each token that is over-represented in toxic documents carries its log-odds
under Dirichlet priors; every other token carries the small negative log-odds of
not being one.  A linear scan finds all maximal scoring segments of a text.  The
chance of a segment that good in clean text follows an extreme-value law, which
turns the segments of a text into one evidence value, and a logistic curve maps
that to a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import fold, read, training_rows
from starwright.llm.textbytes import LOWER, Hasher, blocks, byte_set, runs

#: Letters, digits and everything outside ASCII.
WORD_BYTES = byte_set((48, 57), (97, 122), (128, 255))
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 30_000
#: Tokens with log-odds of their own, at most.
MAX_TOKENS = 20_000
#: Tokens that may pass for toxic by chance, in expectation, at each frequency.
CHANCE_TOKENS = 0.1
THRESHOLD = 0.3

RESULT = ("struct<score:double, n_words:long, "
          "passages:array<struct<start:long, end:long, evidence:double>>>")


@dataclass
class ToxicityModel:
    """Sorted token hashes with their log-odds, the extreme-value law and the final curve."""

    tokens: np.ndarray
    odds: np.ndarray
    other: float
    decay: float = 1.0
    scale: float = 1.0
    intercept: float = -2.0
    slope: float = 0.0

    def evidence(self, score: float, n_words: int) -> float:
        """Minus the log of the expected number of such segments in clean text of that length."""
        return self.decay * score - math.log(self.scale * max(n_words, 1))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * evidence))))


def maximal_segments(positions: list[int], odds: list[float], other: float,
                     ) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a text, in linear time.

    ``positions`` and ``odds`` hold the positive tokens; all tokens between them score
    ``other``, which is negative, so a segment can only begin and end at a positive one.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before it, sum after it
    total, last = 0.0, -1
    for at, value in zip(positions, odds):
        total += other * (at - last - 1)
        start, before, total, last = at, total, total + value, at
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j -= 1
            if j < 0 or found[j][3] >= total:
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
        found.append((start, at + 1, before, total))
    return [(s, e, after - before) for s, e, before, after in found]


def _segments(texts: pa.Array, tokens: np.ndarray, odds: np.ndarray, other: float):
    """For each text: its number of words and its maximal segments."""
    hasher = Hasher()
    slots = np.zeros(1 << 16, dtype=bool)
    slots[(tokens >> np.uint64(48)).astype(np.int64)] = True
    for block in blocks(texts):
        data = LOWER[block.data]
        starts, ends = runs(block, WORD_BYTES[data])
        hashes = hasher.words(data, starts, ends)
        bounds = block.per_text(starts)
        likely = np.flatnonzero(slots[(hashes >> np.uint64(48)).astype(np.int64)])
        where = np.searchsorted(tokens, hashes[likely])
        same = where < len(tokens)
        same[same] = tokens[where[same]] == hashes[likely[same]]
        likely, values = likely[same], odds[where[same]]
        parts = np.searchsorted(likely, bounds)
        for i in range(len(block)):
            lo, hi = parts[i], parts[i + 1]
            yield int(bounds[i + 1] - bounds[i]), maximal_segments(
                (likely[lo:hi] - bounds[i]).tolist(), values[lo:hi].tolist(), other) if hi > lo else []


def _token_counts(batches):
    """Number of toxic and clean documents that hold each token, summed within the task."""
    hasher = Hasher()
    for batch in batches:
        label = np.asarray(batch.column("label"), dtype=bool)
        keys, marks = [], []
        for block in blocks(batch.column("text")):
            data = LOWER[block.data]
            starts, ends = runs(block, WORD_BYTES[data])
            hashes = hasher.words(data, starts, ends)
            bounds = block.per_text(starts)
            for i in range(len(block)):
                own = np.unique(hashes[bounds[i]:bounds[i + 1]])
                keys.append(own)
                marks.append(np.full(len(own), label[block.first + i]))
        if keys:
            token, at = np.unique(np.concatenate(keys), return_inverse=True)
            toxic = np.bincount(at, np.concatenate(marks), len(token)).astype(np.int64)
            seen = np.bincount(at, minlength=len(token))
            yield pa.RecordBatch.from_arrays(
                [pa.array(token.view(np.int64)), pa.array(toxic), pa.array(seen)],
                ["token", "toxic", "seen"])


def _log_tail(hits: np.ndarray, n: np.ndarray, rate: float) -> np.ndarray:
    """Log of a bound on the chance of at least ``hits`` of ``n`` at the given rate."""
    share, rate = hits / np.maximum(n, 1), min(max(rate, 1e-9), 1 - 1e-9)
    rest = np.maximum(1 - share, 1e-12)
    bound = -n * (share * np.log(np.maximum(share, 1e-12) / rate) + rest * np.log(rest / (1 - rate)))
    return np.where(share > rate, bound, 0.0)


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Intercept and slope of a one-variable logistic fit with a slight ridge, by Newton steps."""
    design = np.column_stack([np.ones_like(x), x])
    weights = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * weights)
    return float(weights[0]), float(weights[1])


def fit(rows: DataFrame, prior: float = 50.0) -> ToxicityModel:
    """Fit a model on ``text`` and a 0/1 ``label``; ``rows`` should be bounded.

    Token odds come from one half of the rows, the extreme-value law and the curve from
    the other half.  Without any toxic or any clean row all texts score low.
    """
    rows = rows.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(2))).persist()
    sizes = {r["label"]: r["n"] for r in rows.where("half = 0").groupBy("label")
             .agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    tokens_seen = (rows.where("half = 0").select("text", "label")
                   .mapInArrow(_token_counts, "token long, toxic long, seen long")
                   .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
                   .persist())
    tested = tokens_seen.groupBy("seen").count().orderBy("seen").toPandas()
    counts = (tokens_seen.where("toxic >= 3").orderBy(F.desc("toxic"), "token")
              .limit(20 * MAX_TOKENS).toPandas())
    tokens_seen.unpersist()
    toxic, seen = counts["toxic"].to_numpy(float), counts["seen"].to_numpy(float)
    pseudo = prior * seen / max(n_toxic + n_clean, 1)
    a, b = toxic + pseudo, seen - toxic + pseudo
    odds = (np.log(a / (n_toxic + prior - toxic - pseudo + 1))
            - np.log(b / (n_clean + prior - (seen - toxic) - pseudo + 1)))
    chance = _log_tail(toxic, seen, n_toxic / max(n_toxic + n_clean, 1))
    as_frequent = tested["count"].to_numpy()[::-1].cumsum()[::-1]
    chance += np.log(as_frequent[np.searchsorted(tested["seen"].to_numpy(), seen)])
    keep = np.argsort(chance)[:MAX_TOKENS]
    keep = keep[(chance[keep] <= math.log(CHANCE_TOKENS)) & (odds[keep] > 0)]
    tokens = counts["token"].to_numpy(np.int64).view(np.uint64)[keep]
    order = np.argsort(tokens)
    model = ToxicityModel(tokens[order], odds[keep][order], other=-0.02)

    def features(batches):
        for batch in batches:
            best, number, words = [], [], []
            for n, segments in _segments(batch.column("text"), model.tokens, model.odds, model.other):
                best.append([s for _, _, s in segments])
                number.append(len(segments))
                words.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(words, pa.int64()),
                 pa.array(best, pa.list_(pa.float64()))], ["label", "n_words", "segments"])

    held = (rows.where("half = 1").select("text", "label")
            .mapInArrow(features, "label int, n_words long, segments array<double>").collect())
    rows.unpersist()
    clean = [r for r in held if r["label"] == 0]
    scores = np.array([s for r in clean for s in r["segments"]])
    words = sum(r["n_words"] for r in clean)
    if len(scores):
        model.decay = 1 / max(float(np.mean(scores)), 1e-3)
        model.scale = len(scores) / max(words, 1)
    else:
        model.decay, model.scale = 1.0, 1 / max(words, 1)
    if n_toxic and n_clean and held:
        x = np.array([_total([model.evidence(s, r["n_words"]) for s in r["segments"]]) for r in held])
        model.intercept, model.slope = _logistic(x, np.array([r["label"] for r in held], float))
        model.slope = max(model.slope, 0.0)
    return model


def _total(evidence: list[float]) -> float:
    """Joint evidence of all significant passages of a text."""
    return min(20.0, sum(e for e in evidence if e > 0))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score texts: a struct of ``score``, ``n_words`` and the significant ``passages``.

    Passages are word ranges ``[start, end)``.  A NULL or empty text has no passage and the
    lowest score.
    """

    @F.arrow_udf(RESULT)
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for n_words, segments in _segments(texts, model.tokens, model.odds, model.other):
            passages = [{"start": s, "end": e, "evidence": v} for s, e, x in segments
                        if (v := model.evidence(x, n_words)) > 0]
            out.append({"score": model.probability(_total([p["evidence"] for p in passages])),
                        "n_words": n_words, "passages": passages})
        return pa.array(out, pa.struct([
            ("score", pa.float64()), ("n_words", pa.int64()),
            ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                             ("evidence", pa.float64())])))]))

    return score(text)


def fit_on_corpus(spark: SparkSession, docs: DataFrame, src_dir: str) -> ToxicityModel:
    """A model of the labelled documents outside the held-out fold."""
    labels = read(spark, src_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)
    return fit(training_rows(docs, labels, "toxic", TRAINING_ROWS))


def score_toxicity(spark: SparkSession, src_dir: str) -> DataFrame:
    """Toxicity of every document, with its toxic passages as word ranges."""
    docs = read(spark, src_dir, "documents")
    model = fit_on_corpus(spark, docs, src_dir)
    return (docs.select("doc_id", toxicity(F.col("text"), model).alias("t"))
            .select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                    F.col("t.score").alias("score"),
                    (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"),
                    F.col("t.n_words").alias("n_words"), F.col("t.passages").alias("passages")))
