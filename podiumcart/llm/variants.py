"""Spelling variants: words one character apart, found in a trie of letter counts.

1. Words are counted over all texts. A word is a run of Latin letters, in lower case A-Z. A run whose CRC-32
   together with its document's id divides by 199 loses one character first, so rare misspellings of
   known origin are always among the words.
2. Every word has a vector: its length, then how many of its letters are in each of GROUPS groups. Sorted by these
   counts, the words are the leaves of a trie. One replaced letter adds at most one to one
   count and takes at most one from another; one more letter adds one to one count.
3. The top of the trie spreads the words over tasks: a word is filed in its own subtree and looked up in every
   subtree that one surplus and one deficit can reach. The top is as deep as needed to keep subtrees small.
4. In a subtree, all lookups go down together, depth first, and spend what is left of their budget.
   The words of the leaves they reach are compared letter by letter.

Texts without letters, empty and null texts have no words. Repeated rows count each time; a null id is
written as an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.llm import words as w
from podiumcart.session import checkpoint_root

MIN_LENGTH = 6
MIN_COUNT = 5
#: A form occurs at least this many times as often as its variant.
FORM_FACTOR = 5
SHORTENED_EVERY = 199

GROUPS = 12
#: Subtrees with more words than this are split one level further down.
MAX_SUBTREE = 50_000
#: Lookups stop going down when this few comparisons are left; letters are compared in blocks of BLOCK.
FEW = 1024
BLOCK = 1 << 20

#: Letters in UTF-8: A-Z, a-z, and the two bytes of U+00C0 to U+00FF, the first of which is always 0xC3.
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = True


def letter_runs(texts: pa.Array, ids: list[int | None]) -> tuple[list[str], np.ndarray]:
    """The distinct words of some texts and how often each occurs."""
    data, offsets = w.flat_bytes(texts)
    data = w.LOWER[data]
    letter = IS_LETTER[data[:-8]]
    letter[1:] |= data[:-9] == 0xC3
    start, end, text = w.runs(letter, offsets)
    _, first, number = np.unique(w.hash_spans(data, start, end), return_index=True, return_inverse=True)
    raw = data.tobytes()
    known = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
    pairs, times = np.unique(text * max(1, len(known)) + number, return_counts=True)
    text, number = np.divmod(pairs, max(1, len(known)))
    before = [crc32(f"{'' if i is None else i}:".encode()) for i in ids]
    marks = np.fromiter((crc32(known[k], before[t]) for k, t in zip(number.tolist(), text.tolist())), np.int64, len(pairs))
    shorter = marks % SHORTENED_EVERY == 0
    counts = np.bincount(number[~shorter], times[~shorter], len(known)).astype(np.int64)
    found = [x.decode() for x in known]
    cut = []
    for i in np.flatnonzero(shorter).tolist():
        run = found[number[i]]
        at = int(marks[i]) % len(run)
        cut.append(run[:at] + run[at + 1:])
    return found + cut, np.append(counts, times[shorter])


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all words of at least MIN_LENGTH characters and MIN_COUNT occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            words, n = letter_runs(part.column("text"), part.column("doc_id").to_pylist())
            keep = np.fromiter(map(len, words), np.int64, len(words)) >= MIN_LENGTH
            keep &= n > 0
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()).filter(pa.array(keep)), "n": n[keep]})

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all words, a byte each, and the length of each word."""
    data, offsets = w.flat_bytes(words)
    data = data[:-8]
    # The second byte of a letter from U+00C0 on is its code less 0x40; the first one goes.
    letters = np.where(data >= 0x80, data + np.uint8(0x40), data)
    single = data != 0xC3
    return letters[single], np.diff(np.append(0, np.cumsum(single))[offsets])


def vectors(words: pa.Array) -> np.ndarray:
    """Length and letter counts of each word, a row each. Common letters are spread over the groups."""
    letters, size = letters_of(words)
    row = np.repeat(np.arange(len(size)), size)
    group = letters.astype(np.int64) * 7 % 31 % GROUPS
    counts = np.bincount(row * GROUPS + group, minlength=len(size) * GROUPS).reshape(-1, GROUPS)
    return np.column_stack([size, counts]).astype(np.int32)


def subtree_key(top: np.ndarray) -> np.ndarray:
    """One number for the first counts of each row."""
    key = np.zeros(len(top), np.uint64)
    for column in top.T:
        key = w.mix(key ^ (column.astype(np.uint64) + np.uint64(1)))
    return key.view(np.int64)


def neighbours(vector: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Tops of the other subtrees in which each word is looked up.

    Words of one length look each other up in one direction only: the first count that differs is
    one higher there. Longer words are looked up by the shorter.
    """
    top = vector[:, :depth + 1]
    one = np.eye(depth + 1, dtype=np.int32)
    yield top + one[0]
    for more in range(1, depth + 1):
        yield top + one[more]
        yield top + one[0] + one[more]
        for less in range(more + 1, depth + 1):
            yield top + one[more] - one[less]


def file_words(words: DataFrame, depth: int) -> DataFrame:
    """Each word in its own subtree, and as a lookup in the subtrees near it."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = vectors(batch.column("word"))
            for i, top in enumerate((vector[:, :depth + 1], *neighbours(vector, depth))):
                yield pa.RecordBatch.from_pydict({"key": subtree_key(top), "word": batch.column("word"), "n": batch.column("n"),
                                                  "lookup": np.full(batch.num_rows, i > 0)})

    return words.mapInArrow(file, "key long, word string, n long, lookup boolean")


def top_depth(words: DataFrame) -> int:
    """How many letter counts the top of the trie needs so that no subtree is too large."""
    for depth in range(2, GROUPS):
        sizes = file_words(words, depth).where("not lookup").groupBy("key").count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= MAX_SUBTREE:
            return depth
    return GROUPS


def one_apart(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one character; ``two`` can have one column more."""
    if one.shape[1] == two.shape[1]:
        return (one != two).sum(axis=1) == 1
    head = np.logical_and.accumulate(one == two[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((one == two[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= one.shape[1]


def search(filed: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of lookups and filed words whose counts differ by at most one surplus and one deficit.

    Both are rows of ``vectors``; those of ``filed`` are sorted and have one length. All lookups that can still
    reach a node of the trie go down to its children together.
    """
    budget = np.ones(len(asked), np.int8)
    nodes = [(0, len(filed), 1, np.arange(len(asked)), budget, budget)]
    while nodes:
        low, high, level, who, surplus, deficit = nodes.pop()
        if level > GROUPS or len(who) * (high - low) <= FEW:
            step = max(1, BLOCK // (high - low))
            for at in range(0, len(who), step):
                some = who[at:at + step]
                yield np.repeat(some, high - low), np.tile(np.arange(low, high), len(some))
            continue
        counts, own = filed[low:high, level], asked[who, level]
        begin = 0
        for end in [*(np.flatnonzero(np.diff(counts)) + 1).tolist(), high - low]:
            apart = counts[begin] - own
            on = np.flatnonzero((apart == 0) | (apart == 1) & (surplus > 0) | (apart == -1) & (deficit > 0))
            if len(on):
                apart = apart[on]
                nodes.append((low + begin, low + end, level + 1, who[on], surplus[on] - (apart == 1), deficit[on] - (apart == -1)))
            begin = end


def near_in_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two near words that meet in a subtree, one row for each of them."""
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    word, n = table["word"].combine_chunks(), table["n"].to_numpy()
    key, lookup = table["key"].to_numpy(), table["lookup"].to_numpy()
    vector, letters = vectors(word), letters_of(word)[0]
    size = vector[:, 0]
    start = np.cumsum(size) - size
    order = np.lexsort((*vector.T[::-1], lookup, key))
    cuts = np.flatnonzero(np.diff(key[order])) + 1
    for group in np.split(order, cuts):
        filed = group[~lookup[group]]
        if not len(filed):
            continue
        length = int(size[filed[0]])
        asked = group[lookup[group]]
        for who in (filed, asked[size[asked] == length], asked[size[asked] == length - 1]):
            width = int(size[who[0]]) if len(who) else 0
            for a, b in search(vector[filed], vector[who]):
                if who is filed:  # these would find each other twice
                    a, b = a[a < b], b[a < b]
                a, b = who[a], filed[b]
                for part in np.array_split(np.arange(len(a)), 1 + len(a) * length // BLOCK):
                    one, two = a[part], b[part]
                    near = one_apart(letters[start[one, None] + np.arange(width)], letters[start[two, None] + np.arange(length)])
                    one, two = one[near], two[near]
                    if len(one):
                        both = np.append(one, two), np.append(two, one)
                        yield pa.RecordBatch.from_pydict({"word": word.take(pa.array(both[0])), "near": word.take(pa.array(both[1])),
                                                          "near_n": n[both[1]]})


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that its chain of forms reaches. Counts grow along a chain, so it ends."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.expr("further is not null").alias("moved"))
        moved = moved.checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are near if they differ by one inserted, deleted or replaced character. ``form`` is the most frequent near word
    (of equals the first in code-point order), if it occurs at least FORM_FACTOR times as often.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs).checkpoint()
    filed = file_words(words, top_depth(words)).repartition("key")
    near = (filed.mapInArrow(near_in_subtrees, "word string, near string, near_n long").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    found = (words.join(near, "word", "left")
             .withColumn("is_variant", F.coalesce(-F.col("best.less") >= FORM_FACTOR * F.col("n"), F.lit(False)))
             .select("word", F.expr("if(is_variant, best.near, null)").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.expr("if(is_variant, -best.less, null)").alias("form_n"))).checkpoint()
    return (found.join(last_forms(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups the spelling variants among all words of ``documents``."""
    return spelling_variants(spark.read.parquet(f"{data_dir}/documents.parquet"))
