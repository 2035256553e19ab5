"""Toxicity by compression: which of two dictionaries shortens a text more.

Both Zstandard dictionaries are made from labelled texts. The ordinary one is trained on ordinary
text. The toxic one holds the same, and before it the parts of words that are far more frequent in
toxic texts. A text is compressed in short windows with either. The bytes that the toxic dictionary
saves in the best windows become a score, by a threshold and slope fitted on the same sample.
Case is ignored. A null or empty text saves nothing and gets the score of such texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.llm import words as w
from podiumcart.llm.samples import fold, sample_texts

#: At most so many labelled texts of each kind are learned from.
TOXIC_ROWS, ORDINARY_ROWS = 2_000, 6_000
GRAM = 5
OVER = 20
WINDOW, LONGEST_WINDOW = 64, 4096
BEST_WINDOWS = 3
ORDINARY_BYTES, TOXIC_BYTES = 8192, 4096


def plain(texts: pa.Array) -> list[bytes]:
    """Texts in lower case, with one blank before, between and after words."""
    data, offsets = w.flat_bytes(texts)
    data = w.LOWER[data]
    return [b" " + b" ".join(data[a:b].tobytes().split()) + b" " for a, b in zip(offsets[:-1], offsets[1:])]


def grams(text: bytes) -> np.ndarray:
    """All runs of GRAM bytes as numbers."""
    return np.ndarray((max(0, len(text) - GRAM + 1),), "<u8", text + b"\0" * 8, strides=(1,)) & np.uint64((1 << 8 * GRAM) - 1)


def telling_parts(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Parts of words whose every gram is far more frequent in toxic texts, the most frequent last."""
    counts = [np.unique(np.concatenate([np.unique(grams(t)) for t in texts]), return_counts=True) for texts in (toxic, ordinary)]
    (known, often), (other, seldom) = counts
    at = np.minimum(np.searchsorted(other, known), len(other) - 1)
    elsewhere = np.where(other[at] == known, seldom[at], 0)
    marked = known[(often >= max(3, 0.003 * len(toxic))) & (often / len(toxic) > OVER * (elsewhere + 1) / len(ordinary))]
    parts: Counter[bytes] = Counter()
    for text in toxic:
        at = np.flatnonzero(np.isin(grams(text), marked))
        blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
        word = np.searchsorted(blanks, at, "right") - 1
        inside = at + GRAM - 1 <= blanks[np.minimum(word + 1, len(blanks) - 1)]
        at, word = at[inside], word[inside]
        new = np.flatnonzero((np.diff(at, prepend=-9) != 1) | (np.diff(word, prepend=-1) != 0))
        ends = np.append(new[1:], len(at))[:len(new)] - 1
        parts.update({text[a:b + GRAM] for a, b in zip(at[new].tolist(), at[ends].tolist())})
    return [part for part, n in sorted(parts.items(), key=lambda x: (x[1], x[0])) if n >= 3]


class Compressors:
    """Two dictionaries and the curve that turns saved bytes into a score."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]) -> None:
        windows = [t[i:i + 256] for t in ordinary for i in range(0, len(t), 256)]
        try:
            common = zstandard.train_dictionary(ORDINARY_BYTES, windows).as_bytes()
        except zstandard.ZstdError:  # too little text to train on
            common = b"".join(windows)[-ORDINARY_BYTES:]
        telling = b"\0".join(telling_parts(toxic, ordinary))[-TOXIC_BYTES:] if toxic and ordinary else b""
        self.ordinary, self.toxic = common, telling + b"\0" + common
        self.slope, self.middle = 1.0, 1.0
        saved = np.array([self.saved(t) for t in toxic + ordinary], float)
        label = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
        slope, at = 0.5, -1.0
        for _ in range(2000 if toxic and ordinary else 0):
            miss = 1 / (1 + np.exp(-np.clip(slope * saved + at, -30, 30))) - label
            slope -= 0.05 * (miss * saved).mean()
            at -= 0.5 * miss.mean()
        self.slope, self.at = slope, at

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "pair"}

    def compressors(self) -> tuple:
        """Compressors with the ordinary and the toxic dictionary, made once per process."""
        if not hasattr(self, "pair"):
            how = zstandard.ZstdCompressionParameters(
                window_log=15, hash_log=15, chain_log=14, search_log=4, min_match=GRAM, strategy=zstandard.STRATEGY_GREEDY,
                write_content_size=False, write_dict_id=False)
            self.pair = tuple(zstandard.ZstdCompressor(compression_params=how, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for content in (self.ordinary, self.toxic))
        return self.pair

    def saved(self, text: bytes) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one in the best windows of a text."""
        ordinary, toxic = self.compressors()
        at, best = 0, []
        while at < len(text):
            to = text.find(b" ", at + WINDOW, at + LONGEST_WINDOW)
            if to < 0 or len(text) - to < WINDOW:  # too little would be left for a window that compresses
                to = min(len(text), at + LONGEST_WINDOW)
            window = text[at:to + 1]
            gain = len(ordinary.compress(window)) - len(toxic.compress(window))
            if gain > 0:
                best.append(gain)
            at = to
            if to + 1 >= len(text):
                break
        return sum(sorted(best)[-BEST_WINDOWS:])

    def score(self, texts: pa.Array) -> np.ndarray:
        saved = np.array([self.saved(t) for t in plain(texts)], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * saved + self.at, -30, 30)))


def toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has ``doc_id`` and ``toxic``; only rows for which ``learn`` holds are learned from.
    """
    model = Compressors(*(plain(sample_texts(docs, labels.where(learn & (F.col("toxic") == kind)), rows))
                          for kind, rows in ((1, TOXIC_ROWS), (0, ORDINARY_ROWS))))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": model.score(part.column("text"))})

    return (docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")
            .select("doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document of ``documents``; one document in five is held out of learning."""
    return toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"),
                    fold() != 0)
