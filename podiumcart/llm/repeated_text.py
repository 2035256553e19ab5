"""Passages that repeat across documents: found by hashes of sentences and of word windows, cut out all but the first time.

Two kinds of text count as repeated. Offsets count the characters of the original text.

* Any PASSAGE_WORDS words in a row that occur before, wherever sentences begin or end. Of the short grams inside
  each such window, the one of least hash marks it. Windows in a row with one mark form a stretch. Stretches are
  compared as a whole first, and then the single windows of those that share a mark and differ.
* Sentences of at least UNIT_WORDS words that each occur before and follow each other, shorter sentences between
  them included, with at least PASSAGE_WORDS words in all.

Case and spacing do not matter. Of equal windows or sentences the earliest stays, by document id and then by place
in the text. Spans that touch or overlap form one passage. Common phrases and short boilerplate stay. Null and empty
texts have no words. Rows with one id are taken for parts of one document, and rows without an id are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podiumcart.llm import words as w
from podiumcart.session import run_folder

UNIT_WORDS = 4
PASSAGE_WORDS = 25
SECOND = np.uint64(0xD6E8FEB86659FD93)
ENDS = np.isin(np.arange(256), list(b".!?"))
UNITS = "doc_id long, unit int, one long, two long, place int, words int, start int, end int"
WINDOWS = "doc_id long, place int, one long, two int, start int, end int"


def split_units(texts: pa.Array) -> tuple[w.Words, np.ndarray, np.ndarray]:
    """The words of the texts, and each sentence's first word and number of words."""
    words = w.scan(texts, lower=True)
    if not len(words.start):
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.append(0, np.cumsum(words.data[:-8] == 10))
    new = np.ones(len(words.start), bool)
    new[1:] = (ENDS[words.data[words.end[:-1] - 1]] | (breaks[words.start[1:]] > breaks[words.end[:-1]])
               | (words.text[1:] != words.text[:-1]))
    first = np.flatnonzero(new)
    return words, first, np.diff(first, append=len(words.start))


def sentences(docs: DataFrame, unit_words: int = UNIT_WORDS) -> DataFrame:
    """One row per sentence with two hashes, its number in the text, first word, words and offsets."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            words, first, size = split_units(part.column("text"))
            long = size >= unit_words
            first, size = first[long], size[long]
            if not len(first):
                continue
            place = w.ragged(np.zeros(len(first), np.int64), size).astype(np.uint64)
            hashes = words.hash[w.ragged(first, size)] + place
            at = np.cumsum(size) - size
            letters = np.append(0, np.cumsum((words.data[:-8] & 0xC0) != 0x80))
            text = words.text[first]
            head = letters[words.offsets[text]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(text)),
                "unit": (np.arange(len(text)) - np.searchsorted(text, text)).astype(np.int32),
                "one": np.add.reduceat(w.mix(hashes), at).view(np.int64),
                "two": np.add.reduceat(w.mix(hashes ^ SECOND), at).view(np.int64),
                "place": (first - np.searchsorted(words.text, text)).astype(np.int32),
                "words": size.astype(np.int32),
                "start": (letters[words.start[first]] - head).astype(np.int32),
                "end": (letters[words.end[first + size - 1]] - head).astype(np.int32)})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(split, UNITS)


def least_of(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` values in a row."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def stretches(docs: DataFrame, size: int) -> DataFrame:
    """Windows of ``size`` words in a row with one mark: the mark, a hash of all their words, first word and offsets."""
    gram = (size + 1) // 2

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            words = w.scan(part.column("text"), lower=True)
            at = w.whole_grams(words, size)
            if not len(at):
                continue
            marks = least_of(w.mix(w.grams(words, gram)), size - gram + 1)[at]
            new = np.ones(len(at), bool)
            new[1:] = (marks[1:] != marks[:-1]) | (words.text[at[1:]] != words.text[at[:-1]])
            first = np.flatnonzero(new)
            many = np.diff(first, append=len(at))
            first, length = at[first], many + size - 1
            text = words.text[first]
            place = w.ragged(np.zeros(len(first), np.int64), length).astype(np.uint64)
            letters = np.append(0, np.cumsum((words.data[:-8] & 0xC0) != 0x80))
            head = letters[words.offsets[text]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(text)), "one": marks[new].view(np.int64),
                "two": np.add.reduceat(w.mix(words.hash[w.ragged(first, length)] + place), np.cumsum(length) - length).view(np.int64),
                "place": (first - np.searchsorted(words.text, text)).astype(np.int32), "windows": many.astype(np.int32),
                "start": (letters[words.start[first]] - head).astype(np.int32),
                "end": (letters[words.end[first + length - 1]] - head).astype(np.int32)})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        mark, "doc_id long, one long, two long, place int, windows int, start int, end int")


def marked_twice(docs: DataFrame, size: int) -> DataFrame:
    """The stretches whose mark is found twice or more; ``differ`` tells whether their windows can repeat one by one."""
    found = stretches(docs, size)
    path = run_folder(docs.sparkSession, "repeated_marks")
    # A stretch of more windows than a window has words can repeat windows of its own.
    (found.groupBy("one").agg(F.count("*").alias("times"), F.min("two").alias("least"), F.max("two").alias("most"),
                              F.max("windows").alias("windows"))
     .select("one", "times", ((F.col("least") != F.col("most")) | (F.col("windows") > size)).alias("differ"))
     .where("times > 1 or differ").drop("times").write.parquet(path))
    return found.join(docs.sparkSession.read.parquet(path), "one")


def single_windows(docs: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """Two hashes, first word and offsets of each window of ``size`` words in the stretches ``found``."""
    wanted = found.groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_list("windows").alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            words = w.scan(part.column("text"), lower=True)
            bounds = np.searchsorted(words.text, np.arange(words.texts + 1))
            of = np.repeat(np.arange(words.texts), part.column("places").value_lengths().to_numpy())
            many = part.column("windows").flatten().to_numpy()
            at = w.ragged(bounds[of] + part.column("places").flatten().to_numpy(), many)
            # Rows of one id share their places, so a place can lie past the end of a text.
            at = np.unique(at[at + size <= np.repeat(bounds[of + 1], many)])
            if not len(at):
                continue
            letters = np.append(0, np.cumsum((words.data[:-8] & 0xC0) != 0x80))
            text = words.text[at]
            head = letters[words.offsets[text]]
            other = replace(words, hash=w.mix(words.hash ^ SECOND))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(text)), "place": (at - bounds[text]).astype(np.int32),
                "one": w.grams(words, size)[at].view(np.int64),
                "two": w.mix(w.grams(other, size)[at]).astype(np.uint32).view(np.int32),
                "start": (letters[words.start[at]] - head).astype(np.int32),
                "end": (letters[words.end[at + size - 1]] - head).astype(np.int32)})

    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(cut, WINDOWS)


def with_first(units: DataFrame, place: str, how: str = "inner") -> DataFrame:
    """The rows whose two hashes are found twice or more, with the earliest ``doc_id`` and ``place`` as ``first``."""
    # They are saved, so that a hot one can be split in the join.
    path = run_folder(units.sparkSession, "repeated_text")
    (units.groupBy("one", "two").agg(F.min(F.struct("doc_id", place)).alias("first"), F.count("*").alias("times"))
     .where("times > 1").drop("times").write.parquet(path))
    return units.join(units.sparkSession.read.parquet(path), ["one", "two"], how)


def saved(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once and read again."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Spans that cover every window of ``size`` words that occurs before: ``doc_id``, ``place``, ``last`` and offsets."""
    # What overlaps its own first occurrence stays, or that one would be cut as well.
    last = F.col("place") + F.col("windows") + size - 1
    apart = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("place") >= F.col("first.place") + last - F.col("place"))
    found = saved(with_first(saved(marked_twice(docs, size), "marked_stretches"), "place", "left")
                  .withColumn("again", F.coalesce(apart, F.lit(False))).withColumn("last", last).drop("first"), "stretches")
    single = saved(single_windows(docs, found.where("differ and not again"), size), "single_windows")
    span = ["doc_id", "place", "last", "start", "end"]
    return found.where("again").select(span).unionByName(
        with_first(single.withColumn("windows", F.lit(1)), "place").where(apart).withColumn("last", last).select(span))


def runs(spans: DataFrame) -> DataFrame:
    """Joins spans of one document that touch or overlap; ``place`` and ``last`` are the first word and the one after the last."""
    ordered = Window.partitionBy("doc_id").orderBy("place")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("new", F.when(before >= F.col("place"), 0).otherwise(1))
            .withColumn("run", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                          (F.max("last") - F.min("place")).cast("long").alias("words")).drop("run"))


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per passage that occurred before: ``doc_id``, ``start``, ``end`` and ``words``."""
    again = with_first(sentences(docs), "unit").where("struct(doc_id, unit) != first")
    # Numbers of sentences that follow each other differ from their ranks by the same amount.
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("unit"))
    whole = (again.withColumn("run", F.col("unit") - rank).groupBy("doc_id", "run")
             .agg(F.min("place").alias("place"), F.max(F.col("place") + F.col("words")).alias("last"),
                  F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"))
             .where(F.col("words") >= passage_words).drop("run", "words"))
    return runs(whole.unionByName(repeated_windows(docs, passage_words)))


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents without the passages. A text of which no word is left goes; other texts keep every other character."""
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    kept = F.expr("""concat_ws('', transform(sequence(0, size(_spans)), i -> substring(text,
        if(i = 0, 0, _spans[greatest(i - 1, 0)].end) + 1,
        if(i = size(_spans), length(text), _spans[least(i, size(_spans) - 1)].start)
            - if(i = 0, 0, _spans[greatest(i - 1, 0)].end))))""")
    return (docs.join(spans, "doc_id", "left")
            .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(kept))
            .where(F.col("_spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds the repeated passages of ``documents``."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
