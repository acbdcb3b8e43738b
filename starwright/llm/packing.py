"""Packing tokenized documents into training sequences by the sum-of-squares rule.

Documents are cut into full sequences and a remainder.  Each remainder goes, as it arrives,
to the fill level that keeps the sum of squared counts of partly filled sequences least.  An
array counts the open sequences at each level, so a placement costs one pass over the
levels whatever the number of documents.  Every task packs the documents it reads, without a
shuffle.  At its end it pours the emptiest open sequences into the gaps of the fullest,
which leaves at most one sequence with padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.tables import read
from starwright.llm.textbytes import LOWER, Hasher, blocks, byte_set, runs

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Word forms whose tokens a task remembers.
KNOWN_WORDS = 500_000
#: New words that are joined by blanks and tokenized as one text.
JOINED = 2000

#: Blank and line feed always separate tokens of the vocabulary.
_GAP = byte_set((10, 10), (32, 32))
_LETTER = byte_set((97, 122))
#: ASCII signs but for the apostrophe, which can open a token such as 's.
_SIGN = byte_set((33, 38), (40, 47), (58, 64), (91, 96), (123, 126))

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WordTokenizer:
    """Token ids of many texts at once; each distinct word is tokenized once per task.

    Suits vocabularies that lower-case and never join tokens across white space.  Texts that
    contain the name of a special token are tokenized whole.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._hasher = Hasher()
        ending = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        if ending:
            self._ends[[token for name, token in vocabulary.items() if name.endswith(ending)]] = True
        self._reset()

    def _reset(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._used = np.zeros(1 << 16, dtype=np.uint32), 0
        self._at, self._length = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _split(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in a row, and how many each has."""
        # A word of letters is never cut and closes with an end-of-word token.  So such words can
        # share one text, which costs less than a text for each.
        if all(map(str.isalpha, words)):
            texts = [" ".join(words[i:i + JOINED]) for i in range(0, len(words), JOINED)]
            ids = np.array([i for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
                            for i in e.ids], dtype=np.uint32)
            lengths = np.diff(np.flatnonzero(self._ends[ids]), prepend=-1)
            if len(lengths) == len(words):
                return ids, lengths
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return (np.array([i for ids in encoded for i in ids], dtype=np.uint32),
                np.fromiter(map(len, encoded), np.int64, len(encoded)))

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        for some in (np.flatnonzero(letters), np.flatnonzero(~letters)):
            ids, lengths = self._split([words[i] for i in some])
            while self._used + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            self._ids[self._used:self._used + len(ids)] = ids
            self._known.update(zip([hashes[i] for i in some], range(len(self._at), len(self._at) + len(some))))
            self._at = np.append(self._at, self._used + np.cumsum(lengths) - lengths)
            self._length = np.append(self._length, lengths)
            self._used += len(ids)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; NULL has none."""
        for block in blocks(texts):
            data = LOWER[block.data]
            raw = block.data.tobytes()
            whole = {}
            if any(name in raw for name in self._special):
                for i, (lo, hi) in enumerate(zip(block.offsets, block.offsets[1:])):
                    if any(name in raw[lo:hi] for name in self._special):
                        whole[i] = self._tokenizer.encode(raw[lo:hi].decode(), add_special_tokens=False).ids
            starts, ends = self._cut(block, data)
            hashes = self._hasher.words(data, starts, ends)
            distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self._known) > KNOWN_WORDS:
                self._reset()
            hashes_seen = distinct.tolist()
            rows = [self._known.get(h, -1) for h in hashes_seen]
            new = [i for i, row in enumerate(rows) if row < 0]
            if new:
                lowered = data.tobytes()
                self._learn(distinct[new].tolist(),
                            [lowered[starts[j]:ends[j]].decode() for j in first[new].tolist()])
                for i in new:
                    rows[i] = self._known[hashes_seen[i]]
            rows = np.array(rows, dtype=np.int64)[back]
            lengths = self._length[rows]
            upto = np.append(0, np.cumsum(lengths))
            ids = self._ids[np.repeat(self._at[rows] - upto[:-1], lengths) + np.arange(upto[-1])]
            bounds = upto[block.per_text(starts)]
            for i in range(len(block)):
                yield (np.array(whole[i], dtype=np.uint32) if i in whole
                       else ids[bounds[i]:bounds[i + 1]])

    @staticmethod
    def _cut(block, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words, cut again wherever an ASCII letter meets a sign: no token spans that."""
        starts, ends = runs(block, ~_GAP[data])
        letter, sign = _LETTER[data], _SIGN[data]
        cuts = np.flatnonzero((letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])) + 1
        cuts = cuts[~np.isin(cuts, block.offsets)]
        return np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))


class SumOfSquares:
    """Open sequences by fill level; ``place`` picks the level for the next piece."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> int:
        """The level whose sequence takes the piece; 0 opens a new one.

        Moving a sequence from level h to h + length changes the sum of squares by
        2 * (counts[h + length] - counts[h]) + 2; the ends of the scale are not counted.
        """
        change = 2 * (self.counts[length:] - self.counts[:self.size + 1 - length]) + 2
        change[0] = 2 * self.counts[length] + 1
        change[-1] -= 1
        change[1:][self.counts[1:self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def add(self, piece: tuple) -> list | None:
        """Place a piece (its length comes third); returns its sequence once that is full."""
        level = self.place(piece[2])
        sequence = self.open[level].pop() if level else []
        sequence.append(piece)
        self.counts[level] -= level > 0
        if level + piece[2] == self.size:
            return sequence
        self.counts[level + piece[2]] += 1
        self.open[level + piece[2]].append(sequence)
        return None

    def pour(self) -> Iterator[list]:
        """Close all open sequences: the emptiest are cut up to fill the gaps of the fullest."""
        left = [(level, s) for level, at in enumerate(self.open) for s in at]
        low, high = 0, len(left) - 1
        loose: list[tuple] = []
        while low <= high or loose:
            level, sequence = left[high] if low <= high else (0, [])
            high -= 1
            sequence = list(sequence)
            while level < self.size and (loose or low <= high):
                if not loose:
                    loose = list(left[low][1])
                    low += 1
                doc, start, length, ids, total = loose.pop()
                taken = min(length, self.size - level)
                sequence.append((doc, start, taken, ids[:taken], total))
                if taken < length:
                    loose.append((doc, start + taken, length - taken, ids[taken:], total))
                level += taken
            yield sequence


def pack(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS,
         end_token: int = END_TOKEN) -> DataFrame:
    """One row for each piece of a document, with its sequence and offset there.

    ``docs`` gives ``doc_id`` and ``text``; a NULL or empty text is the end token alone.  Rows
    that repeat are packed again.  Sequence ids hold the number of the task that packed them.
    """

    def rows(sequence: list, number: int) -> Iterator[tuple]:
        offset = 0
        for doc, start, length, ids, total in sequence:
            yield doc, start, length, zlib.crc32(ids.astype("<u4").tobytes()), total, number, offset
            offset += length

    def packed(batches):
        tokenizer, levels = WordTokenizer(tokenizer_json), SumOfSquares(size)
        number = TaskContext.get().partitionId() << 33
        names = [c.split()[0] for c in PIECES.split(", ")]

        def batch_of(out):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * len(names))], names)

        for batch in batches:
            out = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_token)).astype(np.uint32)
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    piece = (doc, start, len(part), part, len(ids))
                    # An open sequence keeps a copy of its part alone, not the whole document.
                    full = [piece] if len(part) == size else levels.add((*piece[:3], part.copy(), piece[4]))
                    if full:
                        out += rows(full, number)
                        number += 1
            yield batch_of(out)
        for sequence in levels.pour():
            yield batch_of(list(rows(sequence, number)))
            number += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(packed, PIECES)


def vocabulary(folder: str | None = None) -> str:
    """The definition of the 49k-token word vocabulary in ``folder`` or ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return pack(read(spark, src_dir, "documents"), vocabulary())
