"""Text quality by a sparse ensemble of rules.

Small boosted trees over statistics of the text propose rules: each path from a root is a
conjunction of comparisons.  A logistic fit with a lasso penalty gives most rules no weight.
The rest become one Spark column expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import NOT_SPACE, fold, read, training_rows
from starwright.llm.textbytes import LOWER, Hasher, blocks, byte_set, runs

#: Labelled documents that the rules are fitted on, at most.
TRAINING_ROWS = 12_000
TREES = 30
DEPTH = 3
PENALTY = 0.002
THRESHOLD = 0.3

#: Shares of bytes of these kinds are statistics.
_KINDS = {
    "upper": byte_set((65, 90)), "digits": byte_set((48, 57)), "stops": byte_set((44, 44), (46, 46)),
    "marks": byte_set((33, 33), (63, 63)), "bars": byte_set((124, 124)),
    "signs": byte_set((34, 43), (47, 47), (58, 62), (64, 64), (91, 96), (123, 123), (125, 126)),
    "lines": byte_set((10, 10)), "beyond_ascii": byte_set((128, 255)),
}
STATISTICS = [*_KINDS, "words", "word_bytes", "distinct_words", "top_word", "repeated_neighbours",
              "distinct_lines", "short_words", "long_words"]


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; all 0 for an empty one."""
    hasher, out = Hasher(), [np.zeros((0, len(STATISTICS)))]
    for block in blocks(texts):
        rows = np.zeros((len(block), len(STATISTICS)))
        size = np.maximum(np.diff(block.offsets), 1)
        for k, kind in enumerate(_KINDS.values()):
            rows[:, k] = np.diff(np.searchsorted(np.flatnonzero(kind[block.data]), block.offsets)) / size
        data = LOWER[block.data]
        starts, ends = runs(block, NOT_SPACE[data])
        words, bounds = hasher.words(data, starts, ends), block.per_text(starts)
        line_starts, line_ends = runs(block, data != 10)
        lines, line_bounds = hasher.words(data, line_starts, line_ends), block.per_text(line_starts)
        length = ends - starts
        for i in range(len(block)):
            own, n = words[bounds[i]:bounds[i + 1]], bounds[i + 1] - bounds[i]
            if n:
                counts = np.unique(own, return_counts=True)[1]
                sizes = length[bounds[i]:bounds[i + 1]]
                held = lines[line_bounds[i]:line_bounds[i + 1]]
                rows[i, len(_KINDS):] = (
                    np.log1p(n), sizes.mean(), len(counts) / n, counts.max() / n,
                    (own[1:] == own[:-1]).mean() if n > 1 else 0,
                    len(np.unique(held)) / max(len(held), 1), (sizes <= 3).mean(), (sizes >= 10).mean())
        out.append(rows)
    return np.concatenate(out)


def text_statistics(text: Column) -> Column:
    """The statistics of a text as a struct of doubles."""

    @F.arrow_udf("struct<" + ", ".join(f"{name}:double" for name in STATISTICS) + ">")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in _statistics(texts).T], STATISTICS)

    return statistics(text)


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, above, bound)``: value > bound, or <= bound."""

    tests: tuple[tuple[int, bool, float], ...]

    def holds(self, x: np.ndarray) -> np.ndarray:
        out = np.ones(len(x), dtype=bool)
        for k, above, bound in self.tests:
            out &= (x[:, k] > bound) == above
        return out

    def column(self, statistics: Column) -> Column:
        out = F.lit(True)
        for k, above, bound in self.tests:
            value = statistics[STATISTICS[k]]
            out = out & (value > bound if above else value <= bound)
        return out


def _split(x: np.ndarray, target: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float] | None:
    """The statistic and bound that lower the squared error most."""
    best, found = 1e-9, None
    total, n = target.sum(), len(target)
    for k, bounds in enumerate(cuts):
        if not len(bounds):
            continue
        at = np.searchsorted(bounds, x[:, k], "left")
        below = np.cumsum(np.bincount(at, minlength=len(bounds) + 1))[:-1]
        sums = np.cumsum(np.bincount(at, target, len(bounds) + 1))[:-1]
        fits = (below >= 10) & (n - below >= 10)
        gain = np.where(fits, sums ** 2 / np.maximum(below, 1)
                        + (total - sums) ** 2 / np.maximum(n - below, 1) - total ** 2 / n, 0)
        if gain.max() > best:
            best, found = gain.max(), (k, float(bounds[gain.argmax()]))
    return found


def propose_rules(x: np.ndarray, y: np.ndarray) -> list[Rule]:
    """The paths of small trees, each grown on what the earlier ones leave unexplained."""
    cuts = [np.unique(np.quantile(column, np.linspace(0.01, 0.99, 50))) for column in x.T]
    rules: dict[Rule, None] = {}
    margin = np.zeros(len(y))
    pick = np.random.default_rng(5)
    for _ in range(TREES):
        rest = y - 1 / (1 + np.exp(-margin))
        some = pick.random(len(y)) < 0.5
        leaves = [((), np.ones(len(y), dtype=bool))]
        for _ in range(DEPTH):
            grown = []
            for tests, rows in leaves:
                used = rows & some
                split = _split(x[used], rest[used], cuts) if used.sum() >= 20 else None
                if split is None:
                    grown.append((tests, rows))
                    continue
                for above in (False, True):
                    path = (*tests, (split[0], above, split[1]))
                    rules[Rule(path)] = None
                    grown.append((path, rows & ((x[:, split[0]] > split[1]) == above)))
            leaves = grown
        for _, rows in leaves:
            if rows.any():
                p = 1 / (1 + np.exp(-margin[rows]))
                margin[rows] += 0.3 * rest[rows].sum() / (np.sum(p * (1 - p)) + 1)
    return list(rules)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic fit with an L1 penalty, by accelerated proximal steps."""
    x = np.column_stack([np.ones(len(x)), x]).astype(np.float32)
    rate = 4 * len(x) / max(float(np.linalg.norm(x.T @ x, 2)), 1.0)
    weights = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - rate * (x.T @ (p - y).astype(np.float32)) / len(x)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        ahead = new + (step / (step + 3)) * (new - weights)
        weights = new
    return float(weights[0]), weights[1:].astype(float)


def fit(rows: DataFrame) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules from ``text`` and a 0/1 ``label``; ``rows`` should be bounded."""
    table = rows.select("label", text_statistics(F.col("text")).alias("s")).select("label", "s.*").toPandas()
    y = table["label"].to_numpy(float)
    if len(set(y)) < 2:
        return (3.0 if y.sum() else -3.0), []
    x = table[STATISTICS].to_numpy(float)
    rules = propose_rules(x, y)
    held = np.column_stack([rule.holds(x) for rule in rules]) if rules else np.zeros((len(y), 0))
    intercept, weights = lasso_logistic(held, y, PENALTY)
    return intercept, [(rule, w) for rule, w in zip(rules, weights) if w]


def quality(statistics: Column, model: tuple[float, list[tuple[Rule, float]]]) -> Column:
    """The chance that a text with these statistics is good, as a column expression."""
    intercept, rules = model
    total = F.lit(intercept)
    for rule, weight in rules:
        total = total + F.when(rule.column(statistics), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(spark: SparkSession, src_dir: str) -> DataFrame:
    """Quality of every document; NULL and empty texts are scored by their all-zero statistics."""
    docs = read(spark, src_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit(training_rows(docs, read(spark, src_dir, "labels").where(~held_out), "quality", TRAINING_ROWS))
    return (docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
            .select("doc_id", held_out.alias("held_out"), quality(F.col("s"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
