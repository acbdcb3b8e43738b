"""Hard negatives: for each anchor and positive, the best rows of other labels within a score window.

Scores are integer inner products of quantized vectors, so every plan gives the same ranks.
Each row stores its angles to some reference directions.  By the triangle inequality, the angle
between an anchor and a row lies between the difference and the sum of their angles to any
reference.  Its cosine times both norms bounds the score.  Rows are stored by reference and
angle, so that a run of them covers narrow ranges of angles and norms, and one interval bounds
all of its scores.  Only the anchors whose windows overlap that interval are scored with the run.

Anchors are taken in pages of a fixed number, which bounds what is broadcast and how many
candidates a task holds.  Every page meets all rows.  Each task returns the best few rows of each
window, and these are ranked once more over all tasks.  No row is grouped by label or vector.

Rows with a NULL id, label or vector, or with a NULL or non-finite component, take no part.
Missing components of a shorter vector count as zero.  Rows that repeat an id count once, with
their best score.  Equal scores are ordered by id.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import new_work_folder

#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Positives of an anchor, and negatives of each positive.
POSITIVES = 5
NEGATIVES = 5
#: Percentage of the positive's score that a negative must reach at least.
NEAREST = 80
REFERENCES = 16
#: Anchors that are searched at once: a few tens of megabytes in each task.
PAGE = 20_000
#: Rows whose scores are bounded together.
RUN = 512
#: Found rows that a task ranks at once.
MERGED = 10_000
#: Room for rounding in the bounds, relative to the product of the norms.
SLACK = 1e-9

_STORED = "vec_id long, label long, vector array<double>, norm double, home int, angles array<double>"


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of vectors, with zeros for missing components."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    table = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    table[np.arange(table.shape[1]) < lengths[:, None]] = values
    return table


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of both; exact for whole numbers whose products stay below 2**53."""
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each row to each reference; a right angle for zero vectors."""
    norms = np.outer(np.linalg.norm(vectors, axis=1), np.linalg.norm(references, axis=1))
    return np.arccos(np.clip(products(vectors, references) / np.where(norms > 0, norms, np.inf), -1, 1))


@dataclass
class Anchors:
    """One page of anchors, with the scores that their positives reached."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    #: Windows of scores: lowest and highest wanted score of each positive, by anchor.
    low: np.ndarray
    high: np.ndarray

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest possible score of each anchor with a run of rows."""
        lo, hi = angles.min(axis=0), angles.max(axis=0)
        nearest = np.maximum(np.maximum(lo - self.angles, self.angles - hi), 0).max(axis=1)
        farthest = np.minimum(np.minimum(self.angles + hi, 2 * np.pi - self.angles - lo), np.pi).min(axis=1)
        cosines = np.cos(np.stack([farthest, nearest]))
        # The largest norm stretches the bound away from zero, the least one keeps it near.
        least = self.norms * np.where(cosines[0] < 0, norms.max(), norms.min()) * cosines[0]
        most = self.norms * np.where(cosines[1] > 0, norms.max(), norms.min()) * cosines[1]
        slack = SLACK * self.norms * norms.max() + 1
        return least - slack, most + slack


class Best:
    """The best few rows of each window that a task has met so far."""

    def __init__(self, windows: int, size: int) -> None:
        self.size = size
        self.rows = np.zeros((0, 3), dtype=np.int64)
        self.waiting: list[np.ndarray] = []
        #: The score that a further row must reach.
        self.needed = np.full(windows, -np.inf)

    def add(self, window: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        """Keeps rows for the next ranking, which comes once they outnumber the ranked ones."""
        if len(window):
            self.waiting.append(np.stack([window, -score.astype(np.int64), vec_id], axis=1))
            if sum(map(len, self.waiting)) > len(self.rows) + MERGED:
                self.rank()

    def rank(self) -> None:
        rows, self.waiting = np.concatenate([self.rows, *self.waiting]), []
        # The best score of a repeated id counts.
        rows = rows[np.lexsort((rows[:, 1], rows[:, 2], rows[:, 0]))]
        rows = rows[np.diff(rows[:, [0, 2]], axis=0, prepend=-1 - rows[:1, [0, 2]]).any(axis=1)]
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        place = np.arange(len(rows)) - first
        self.rows = rows[place < self.size]
        full = rows[place == self.size - 1]
        self.needed[full[:, 0]] = -full[:, 1]


def _search(batches: Iterator[pa.RecordBatch], anchors: Anchors, size: int, same: bool) -> Iterator[pa.RecordBatch]:
    """The best rows of each window, with the anchor's label (``same``) or with another one."""
    count = anchors.low.shape[1]
    best = Best(anchors.low.size, size)
    for batch in batches:
        ids, labels, norms = (batch.column(name).to_numpy() for name in ("vec_id", "label", "norm"))
        vectors, turned = matrix(batch.column("vector")), matrix(batch.column("angles"))
        home = batch.column("home").to_numpy()
        starts = np.unique(np.append(np.arange(0, len(ids), RUN), np.flatnonzero(np.diff(home)) + 1))
        for lo, hi in zip(starts, np.append(starts[1:], len(ids))):
            least, most = anchors.bounds(turned[lo:hi], norms[lo:hi])
            floor = np.maximum(anchors.low, best.needed.reshape(-1, count))
            near = np.flatnonzero(((most[:, None] >= floor) & (least[:, None] <= anchors.high)).any(axis=1))
            for part in np.array_split(near, len(near) // 4096 + 1):
                scores = products(anchors.vectors[part], vectors[lo:hi])
                wanted = (anchors.labels[part, None] == labels[lo:hi]) == same
                who, row = np.nonzero(wanted & (scores >= floor[part].min(axis=1)[:, None]))
                score, who, row = scores[who, row], part[who], row + lo
                other = ids[row] != anchors.ids[who]
                for k in range(count):
                    fits = other & (score >= floor[who, k]) & (score <= anchors.high[who, k])
                    best.add(who[fits] * count + k, score[fits], ids[row[fits]])
    best.rank()
    window, score, vec_id = best.rows.T
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (window, -score, vec_id)], ["spot", "score", "vec_id"])


def _ranked(stored: DataFrame, anchors: Anchors, size: int, same: bool) -> DataFrame:
    """``spot``, ``score``, ``vec_id`` and ``rank`` of the best rows of each window over all tasks."""
    page = stored.sparkSession.sparkContext.broadcast(vars(anchors))
    found = stored.mapInArrow(lambda batches: _search(batches, Anchors(**page.value), size, same),
                              "spot long, score long, vec_id long")
    order = Window.partitionBy("spot").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("spot", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))


def store(vectors: DataFrame) -> DataFrame:
    """The quantized rows with their norms and their angles to the references, near rows together.

    The references are the vectors of ``REFERENCES`` rows, picked by a hash of their ids.
    """
    component = F.col("embedding")
    whole = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                            component.cast("array<double>").alias("embedding"))
             .where(F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND "
                           "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"))
             .withColumn("vector", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double"))))
    picked = whole.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(REFERENCES).select("vector").toArrow()
    references = matrix(picked.column("vector").combine_chunks())
    references = references[np.abs(references).any(axis=1)]

    def measured(batches):
        for batch in batches:
            table = matrix(batch.column("vector"))
            turned = angles(table, references) if len(references) else np.full((len(table), 1), np.pi / 2)
            home = turned.argmin(axis=1) if len(turned) else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("vector"),
                 pa.array(np.linalg.norm(table, axis=1)), pa.array(home.astype(np.int32)),
                 pa.FixedSizeListArray.from_arrays(turned.ravel(), turned.shape[1]).cast(pa.list_(pa.float64()))],
                ["vec_id", "label", "vector", "norm", "home", "angles"])

    near = ["home", F.expr("angles[home]"), "vec_id"]
    return (whole.select("vec_id", "label", "vector").mapInArrow(measured, _STORED)
            .repartitionByRange(*near).sortWithinPartitions(*near).checkpoint())


def _page(rows: pa.Table) -> Anchors:
    low = np.full((len(rows), 1), -np.inf)
    rows = rows.combine_chunks()
    column = {name: rows.column(name).combine_chunks() for name in rows.column_names}
    return Anchors(column["vec_id"].to_numpy(), column["label"].to_numpy(), matrix(column["vector"]),
                   column["norm"].to_numpy(), matrix(column["angles"]), low, -low)


def mine_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Negatives of each anchor and positive: ``rank`` from 1 by falling score.

    ``vectors`` has the columns ``vec_id``, ``embedding`` and ``label``.  An anchor's positives
    are the rows of its label with the highest scores.
    """
    spark = vectors.sparkSession
    stored = store(vectors)
    anchors = stored.where(is_anchor).dropDuplicates(["vec_id"]).orderBy("vec_id")
    folder, last = new_work_folder(spark, "negatives"), None
    while True:
        rest = anchors if last is None else anchors.where(F.col("vec_id") > last)
        page = _page(rest.limit(PAGE).toArrow())
        positives = _ranked(stored, page, POSITIVES, same=True).orderBy("spot", "rank").toArrow()
        who, rank, score, other = (positives.column(name).to_numpy() for name in ("spot", "rank", "score", "vec_id"))
        # A window without a positive stays empty.
        page.low, page.high = np.full((2, len(page.ids), POSITIVES), np.inf)
        page.low[who, rank - 1], page.high[who, rank - 1] = -(-NEAREST * score // 100), score
        page.high[np.isinf(page.high)] = -np.inf
        pairs = spark.createDataFrame(pa.table({
            "spot": who * POSITIVES + rank - 1, "anchor_id": page.ids[who], "positive_id": other,
            "positive_score": score}))
        found = _ranked(stored, page, NEGATIVES, same=False)
        (found.join(F.broadcast(pairs), "spot")
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(folder))
        if len(page.ids) < PAGE:
            return spark.read.parquet(folder)
        last = int(page.ids[-1])
