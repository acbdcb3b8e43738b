"""Language of each word, and of each text, by a linear-chain conditional random field.

A word's features are itself (the lexicon), its beginnings and endings and its three-byte
pieces, all hashed into one weight table.  Learned transitions say how readily one language
follows another.  Forward-backward sums give each word its chances in context, also where a
text switches languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.llm.tables import fold, read
from starwright.llm.textbytes import LOWER, Block, Hasher, blocks, byte_set, runs

#: ASCII letters and everything outside ASCII.
LETTERS = byte_set((97, 122), (128, 255))
#: Documents that the model is fitted on, at most, and their length in characters, at most.
TRAINING_ROWS = 3_000
TRAINING_CHARS = 10_000
#: Training documents of one language, at most.  Spark keeps so few rows of a group before it shuffles them.
LANGUAGE_ROWS = 1_000
TABLE_BITS = 18
#: Words decoded at once, and the words around them that are decoded for context.
WINDOW, CONTEXT = 64, 8
UNKNOWN = "und"


def _features(starts: np.ndarray, ends: np.ndarray, sums: np.ndarray, hasher: Hasher):
    """Weight rows of each word's features, and where each word's features begin."""
    n = len(starts)
    parts = [(np.arange(n), starts, ends, 0)]
    for size in (1, 2, 3, 4):
        parts.append((np.arange(n), starts, np.minimum(starts + size, ends), size))
        parts.append((np.arange(n), np.maximum(ends - size, starts), ends, 10 + size))
    pieces = np.maximum(ends - starts - 2, 0)
    owner = np.repeat(np.arange(n), pieces)
    begin = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    parts.append((owner, begin, begin + 3, 20))
    owners = np.concatenate([p[0] for p in parts])
    rows = np.concatenate([
        (hasher.ranges(sums, lo, hi) * np.uint64(2 * kind + 1)) >> np.uint64(64 - TABLE_BITS)
        for _, lo, hi, kind in parts]).astype(np.int64)
    order = np.argsort(owners, kind="stable")
    return rows[order], np.searchsorted(owners[order], np.arange(n))


class _Words:
    """The words of a block; features are kept for distinct ones only."""

    def __init__(self, block: Block, hasher: Hasher) -> None:
        data = LOWER[block.data]
        starts, ends = runs(block, LETTERS[data])
        self.bounds = block.per_text(starts)
        _, first, self.kind = np.unique(hasher.words(data, starts, ends), return_index=True,
                                        return_inverse=True)
        length = (ends - starts)[first]
        begin = np.cumsum(length) - length
        different = data[np.repeat(starts[first] - begin, length) + np.arange(length.sum())]
        self.rows, self.begin = _features(begin, begin + length, hasher.prefix(different), hasher)

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Sum of the feature weights of each word, by language."""
        if not len(self.kind):
            return np.zeros((0, table.shape[1]), dtype=np.float32)
        return np.add.reduceat(table[self.rows], self.begin)[self.kind]


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each label at each place of some chains, and expected transition counts.

    ``scores`` is (chains, places, labels).
    """
    step = np.exp(transitions)
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = own.copy(), np.ones_like(own)
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, own.shape[1]):
        ahead[:, t] *= ahead[:, t - 1] @ step
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(own.shape[1] - 2, -1, -1):
        back[:, t] = (back[:, t + 1] * own[:, t + 1]) @ step.T
        back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
    chances = ahead * back
    chances /= chances.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (own * back)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return chances, pairs.sum(axis=(0, 1))


def fit(texts: list[str], labels: list[int], n_labels: int, rounds: int = 6,
        ) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transitions from texts in one language each.

    Chains are built from pieces of several texts, so that they switch languages.
    """
    table = np.zeros((1 << TABLE_BITS, n_labels), dtype=np.float32)
    squares = np.full_like(table, 1e-3)
    transitions = np.zeros((n_labels, n_labels), dtype=np.float32)
    hasher, pick = Hasher(), np.random.default_rng(3)
    labels = np.array(labels, dtype=np.int64)
    held = []
    for block in blocks(pa.array(texts, pa.string()), max_bytes=1 << 18):
        words = _Words(block, hasher)
        held.append((words, np.repeat(labels[block.first:block.first + len(block)], np.diff(words.bounds))))
    piece = 16
    for turn in range(rounds):
        for words, truth in held:
            chains = len(truth) // WINDOW
            if not chains:
                continue
            order = (pick.permutation(len(truth) // piece)[:, None] * piece + np.arange(piece)).ravel()
            order = order[:chains * WINDOW]
            order = order[:len(order) // WINDOW * WINDOW].reshape(-1, WINDOW)
            goal = np.eye(n_labels, dtype=np.float32)[truth[order]]
            chances, pairs = forward_backward(words.scores(table)[order], transitions)
            miss = np.zeros((len(words.begin), n_labels), dtype=np.float32)
            np.add.at(miss, words.kind[order.ravel()], (goal - chances).reshape(-1, n_labels))
            sizes = np.diff(np.append(words.begin, len(words.rows)))
            slope = np.zeros_like(table)
            np.add.at(slope, words.rows, np.repeat(miss, sizes, axis=0))
            slope /= order.size
            squares += slope ** 2 * 1e4
            table += 10 * slope / np.sqrt(squares) - 1e-4 * table
            seen = np.einsum("nti,ntj->ij", goal[:, :-1], goal[:, 1:])
            transitions += 2 * (seen - pairs).astype(np.float32) / order.size
    return table, transitions


def _decode(texts: pa.Array, table: np.ndarray, transitions: np.ndarray):
    """For each text, the mean chance of each language over its words (0 without words)."""
    hasher = Hasher()
    for block in blocks(texts):
        words = _Words(block, hasher)
        shares = np.zeros((len(block), table.shape[1]))
        count = np.diff(words.bounds)
        windows = -(-count // WINDOW)
        text = np.repeat(np.arange(len(block)), windows)
        if len(text):
            begin = words.bounds[text] + WINDOW * (
                np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows))
            at = begin[:, None] + np.arange(-CONTEXT, WINDOW + CONTEXT)
            inside = (at >= words.bounds[text][:, None]) & (at < words.bounds[text + 1][:, None])
            scores = words.scores(table)[np.where(inside, at, 0)]
            scores[~inside] = 0
            chances = _chances(scores, transitions)[:, CONTEXT:-CONTEXT]
            chances[~inside[:, CONTEXT:-CONTEXT]] = 0
            np.add.at(shares, text, chances.sum(axis=1))
        yield from shares / np.maximum(count, 1)[:, None]


def _chances(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    return forward_backward(scores, transitions)[0]


def identify(text: Column, languages: list[str], table: np.ndarray, transitions: np.ndarray,
             spark: SparkSession) -> Column:
    """A struct of the likeliest language ``lang_pred`` of a text and its ``score``.

    Texts without a letter, or NULL, are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast((table, transitions))

    @F.arrow_udf("struct<lang_pred:string, score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        shares = list(_decode(texts, *shared.value))
        best = [int(row.argmax()) for row in shares]
        return pa.StructArray.from_arrays(
            [pa.array([languages[b] for b in best], pa.string()),
             pa.array([min(1.0, float(row[b])) for row, b in zip(shares, best)], pa.float64())],
            ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not languages:
        return nothing
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def training_texts(docs: DataFrame) -> DataFrame:
    """``text`` and ``lang`` of at most ``TRAINING_ROWS`` documents, dealt evenly over the languages.

    The rows are picked by a hash of their ids.  Of a long text the first ``TRAINING_CHARS``
    characters are taken, so the sample has the same size whatever the corpus holds.
    """
    turn = F.xxhash64("doc_id", F.lit(13))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("turn", "doc_id"))
    picked = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", turn.alias("turn"))
              .withColumn("nth", nth).where(F.col("nth") <= LANGUAGE_ROWS)
              .orderBy("nth", "turn", "lang").limit(TRAINING_ROWS).select("doc_id", "lang").distinct())
    return (docs.select("doc_id", F.left("text", F.lit(TRAINING_CHARS)).alias("text"))
            .join(F.broadcast(picked), "doc_id").orderBy(turn, "doc_id", "text").limit(TRAINING_ROWS)
            .select("text", "lang"))


def identify_languages(spark: SparkSession, src_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = read(spark, src_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    sample = training_texts(docs.where(~held_out)).toPandas()
    languages = sorted(sample["lang"].unique())
    table, transitions = fit(sample["text"].tolist(), [languages.index(v) for v in sample["lang"]],
                             max(len(languages), 1))
    found = identify(F.col("text"), languages, table, transitions, spark)
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
