"""Language-model scores of whole texts: a hashed maximum-entropy model, and unigram counts beside it.

The probability of a token is that of its class after the tokens before it, times that of the word within the
class, after the same tokens. The most frequent words are classes of their own; other words share a class by their
last letters, which go with language and part of speech. Both steps have a softmax over features of the context: the last word,
the one before it (a skip feature), and the pair of their classes or the token's own class. The words of a class are
dealt over CELLS outputs by their hash, and words of one output share its probability by how often they occur.

Features are hashed into weight matrices that grow with the vocabulary. Every Spark task runs gradient updates on its
share of all training texts. Small partitions are learned from together, and a feature's weights are averaged
by how often each task saw it.

Words are counted over all training texts. Blocks of documents get back only counts that differ
from their own, so the vocabulary never has to fit in one place. A null text counts as empty and has
only its end token. Rows without an id are scored like any other, and repeated rows each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.llm import words as w
from podiumcart.llm.samples import fold
from podiumcart.session import run_folder

#: Texts of about this many characters are scored together, and learned from by one task.
BLOCK_CHARS = 7_000_000
SHARE_CHARS = 1 << 25
FREQUENT, ENDINGS = 24, 40
CLASSES = FREQUENT + ENDINGS
CELLS = CLASSES  # outputs for the words of a class; both steps use matrices of the same shape
#: Hashed rows for each word feature: a 256th of the vocabulary, within these powers of two.
BUCKET_BITS = 10, 16
BATCH, RATE = 4096, 0.5
PART = 1 << 17  # tokens whose features are held at once
END = np.uint64(0x5E4D)  # the end token's hash


@dataclass
class Tokens:
    """Words and end tokens of several texts: hashes, texts, and classes by last letters."""

    hash: np.ndarray
    text: np.ndarray
    ending: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = w.scan(texts, lower=True)
        last = words.data[words.end - 1].astype(np.uint64) << np.uint64(8) | words.data[np.maximum(words.end - 2, words.start)]
        ends = np.searchsorted(words.text, np.arange(words.texts), "right")
        return cls(np.insert(words.hash, ends, END), np.insert(words.text, ends, np.arange(words.texts)),
                   np.insert((w.mix(last) % np.uint64(ENDINGS)).astype(np.int64), ends, 0))

    def classes(self, frequent: np.ndarray) -> np.ndarray:
        """The class of each token; ``frequent`` holds the sorted hashes of words with their own class."""
        if not len(frequent):
            return FREQUENT + self.ending
        at = np.minimum(np.searchsorted(frequent, self.hash), len(frequent) - 1)
        return np.where(frequent[at] == self.hash, at, FREQUENT + self.ending)

    def cells(self) -> np.ndarray:
        """The output of each token among the words of its class."""
        return (self.hash >> np.uint64(20) & np.uint64(CELLS - 1)).astype(np.int64)

    def contexts(self, classes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of both weight matrices for the features before each token: for its class, and for its word."""
        before = np.zeros((2, len(self.hash)), np.uint64)
        kinds = np.full((2, len(self.hash)), CLASSES)
        for back in (1, 2):
            same = np.flatnonzero(self.text[back:] == self.text[:-back]) + back
            before[back - 1][same] = self.hash[same - back]
            kinds[back - 1][same] = classes[same - back]
        own = w.mix(classes.astype(np.uint64) + np.uint64(1))
        of_class, of_word = ((x % np.uint64(buckets)).astype(np.int64) for x in (before, w.mix(before ^ own)))
        return (np.stack([of_class[0], of_class[1] + buckets, 2 * buckets + kinds[0] * (CLASSES + 1) + kinds[1]]),
                np.stack([of_word[0], of_word[1] + buckets, 2 * buckets + classes]))


    def steps(self, frequent: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Both choices for up to BATCH tokens at a time: which, where the tokens are, rows of weights, and outputs."""
        for low in range(0, len(self.hash), PART):
            first = max(0, low - 2)  # the context of the part's first tokens
            part = Tokens(*(x[first:low + PART] for x in (self.hash, self.text, self.ending)))
            classes, skip = part.classes(frequent), low - first
            contexts, some = part.contexts(classes, buckets), np.arange(skip, len(classes))
            # A frequent word is all of its class.
            for k, at, outputs in ((0, some, classes), (1, some[classes[skip:] >= FREQUENT], part.cells())):
                rows = contexts[k]
                for here in np.split(at, range(BATCH, len(at), BATCH)):
                    if len(here):
                        yield k, here + first, rows[:, here], outputs[here]


def class_powers(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The odds of all classes after each context, and their sums."""
    powers = np.take(weights, rows[0], axis=0)
    powers += np.take(weights, rows[1], axis=0)
    powers += np.take(weights, rows[2], axis=0)
    np.clip(powers, -60, 60, out=powers)  # far beyond any trained sum, within the range of floats
    np.exp(powers, out=powers)
    return powers, powers.sum(axis=1)


def update(weights: np.ndarray, squares: np.ndarray, times: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient update on a batch of tokens, with a rate that falls where a weight row has moved much."""
    miss, total = class_powers(weights, rows)
    miss /= total[:, None]
    miss[np.arange(len(classes)), classes] -= 1
    for own in rows:
        order = np.argsort(own.astype(np.uint16 if len(weights) <= 1 << 16 else np.int64), kind="stable")
        first = np.flatnonzero(np.diff(own[order], prepend=-1))
        # Numpy sums rows of complex numbers, two floats each, three times as fast.
        slope = np.add.reduceat(np.take(miss, order, axis=0).view(np.complex64), first, axis=0).view(np.float32)
        hit = own[order[first]]
        times[hit] += np.diff(first, append=len(own))
        squares[hit] += np.square(slope).mean(axis=1)
        weights[hit] -= RATE * slope / (np.sqrt(squares[hit])[:, None] + 1.0)


def fit(docs: DataFrame, frequent: np.ndarray, buckets: int) -> np.ndarray:
    """The weight matrices for classes and for words, trained on all ``docs``."""
    shape = (2, 2 * buckets + (CLASSES + 1) ** 2, CLASSES)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(shape, np.float32)
        squares, times = np.zeros((2, *shape[:2]), np.float32)
        for part in w.slices(batches, max_bytes=1 << 20):
            tokens = Tokens.of(part.column("text"))
            for k, _, rows, outputs in tokens.steps(frequent, buckets):
                update(weights[k], squares[k], times[k], rows, outputs)
        for k, (matrix, seen) in enumerate(zip(weights, times)):
            rows = np.flatnonzero(seen)
            for some in np.split(rows, range(BATCH, len(rows), BATCH)):
                flat = pa.array((matrix[some] * seen[some, None]).ravel())
                yield pa.RecordBatch.from_pydict({
                    "step": np.full(len(some), k, np.int32), "row": some.astype(np.int32), "times": seen[some],
                    "weights": pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * CLASSES, flat)})

    # Spark sums the matrices row by row, so that no task or driver holds those of several tasks. Rows are dealt out
    # before they are summed, as floats: sums by task would be longer and no fewer.
    means = [(F.sum(F.col("weights")[c]) / F.sum("times")).cast("float") for c in range(CLASSES)]
    found = (docs.select("text").mapInArrow(train, "step int, row int, times float, weights array<float>")
             .repartition("step", "row").groupBy("step", "row").agg(F.array(*means).alias("weights")).toArrow())
    weights = np.zeros(shape, np.float32)
    if found.num_rows:
        rows = found["weights"].combine_chunks().flatten().to_numpy()
        weights[found["step"].to_numpy(), found["row"].to_numpy()] = rows.reshape(-1, CLASSES)
    return weights


def language_model(docs: DataFrame, learn: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Scores are log10 probabilities of whole texts; ``base_score`` is that of the smoothed unigram
    counts. Only rows for which ``learn`` holds are learned from.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    docs = docs.select("doc_id", "text", learn.alias("learn"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))

    def count(block: pa.Table) -> pa.Table:
        tokens = Tokens.of(block["text"].combine_chunks())
        known, first, number = np.unique(tokens.hash, return_index=True, return_inverse=True)
        learned = np.bincount(number, block["learn"].to_numpy()[tokens.text], len(known)).astype(np.int64)
        return pa.table({"block": np.full(len(known), block["block"][0].as_py()), "word": known.view(np.int64),
                         "ending": tokens.ending[first].astype(np.int32), "n": learned})

    path = run_folder(spark, "words_by_block")
    docs.groupBy("block").applyInArrow(count, "block long, word long, ending int, n long").write.parquet(path)
    found = spark.read.parquet(path)
    path = run_folder(spark, "vocabulary")
    found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("total")).write.parquet(path)
    vocabulary = spark.read.parquet(path)

    top = vocabulary.where("total > 0").orderBy(F.desc("total"), "word").limit(FREQUENT).collect()
    frequent = np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))
    totals = {r.word: r.total for r in top}
    own = np.array([[totals[int(h)], 1] for h in frequent.view(np.int64)], float).reshape(-1, 2)
    cell = F.shiftrightunsigned("word", 20).bitwiseAND(F.lit(CELLS - 1)).cast("int").alias("cell")
    rest = vocabulary.where((F.col("total") > 0) & ~F.col("word").isin(list(totals))).groupBy("ending", cell).agg(
        F.sum("total").alias("n"), F.count("*").alias("v")).collect()
    sizes = np.zeros((CLASSES, CELLS, 2))  # tokens and distinct words of each output
    sizes[:len(own)] = own[:, None]
    for r in rest:
        sizes[FREQUENT + r.ending, r.cell] = r.n, r.v
    n, v = sum(totals.values()) + sum(r.n for r in rest), len(totals) + sum(r.v for r in rest)
    buckets = 1 << min(max(int(v // 256).bit_length(), BUCKET_BITS[0]), BUCKET_BITS[1])
    share, tasks = docs.where("learn"), int(1 + chars // SHARE_CHARS)
    if share.rdd.getNumPartitions() > 2 * tasks:
        share = share.coalesce(tasks)
    weights = spark.sparkContext.broadcast(fit(share, frequent, buckets))  # at most 2 x 135,297 rows

    def score(block: pa.Table, others: pa.Table) -> pa.Table:
        tokens = Tokens.of(block["text"].combine_chunks())
        known, number = np.unique(tokens.hash, return_inverse=True)
        counts = np.bincount(number, block["learn"].to_numpy()[tokens.text], len(known))
        counts[np.searchsorted(known, others["word"].to_numpy().view(np.uint64))] = others["total"].to_numpy()
        counts = counts[number]
        classes = tokens.classes(frequent)
        odds = np.zeros(len(classes))
        for k, at, rows, outputs in tokens.steps(frequent, buckets):
            powers, total = class_powers(weights.value[k], rows)
            odds[at] += np.log(np.maximum(powers[np.arange(len(at)), outputs], 1e-30) / total)
        size = sizes[classes, tokens.cells()]
        within = np.log10((counts + 0.5) / (size[:, 0] + 0.5 * (size[:, 1] + 1)))
        per_text = lambda x: np.bincount(tokens.text, x, block.num_rows)
        return pa.table({
            "doc_id": block["doc_id"], "held_out": pa.array(~block["learn"].to_numpy()),
            "n_tokens": per_text(None), "n_known": per_text(counts > 0).astype(np.int64),
            "train_tokens": np.full(block.num_rows, n),
            "base_score": per_text(np.log10((counts + 0.5) / (n + 0.5 * (v + 1)))),
            "score": per_text(odds / np.log(10) + within)})

    elsewhere = found.join(vocabulary.select("word", "total"), "word").where("total != n").select("block", "word", "total")
    return docs.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document of ``documents``; one document in five is held out of learning."""
    return language_model(spark.read.parquet(f"{data_dir}/documents.parquet"), fold() != 1)
