"""Removes all text that repeats over at least LENGTH bytes, wherever it stands.

A byte goes if a string of LENGTH bytes covers it that also starts anywhere else, in the same text or another.
Texts are parsed into phrases, so that most strings are compared by the phrases they hold:

1. A rolling hash sets triggers, and phrases run from trigger to trigger. A string's trigger is where the hash is least
   in it, so equal strings have the same one. Neighbouring string starts with one trigger form a section.
2. What all strings around a section's trigger share is its core. If a core occurs once, so do all strings of its section.
3. If all that a section's strings cover occurs twice, so do all of them. This settles all but the ends of repeats.
4. For other sections with a repeated core the parse leaves open where in a phrase the repeat ends. Only the passages
   that they cover are kept, once for each distinct section. They are parsed again into short sections, and what these
   leave open is compared string by string.

Strings are put together by digests of 128 bits instead of by rank in a sorted order, since a phrase that very many
documents hold would keep its part of that order in one task. Digests are counted before they meet.

A null or empty text has no bytes. Repeated rows repeat each other's text. A null id stays null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.llm import words as w
from podiumcart.session import run_folder

#: Strings of this many bytes are compared.
LENGTH = 400
#: Bytes under a rolling hash, and how many places for them a string has.
ROLL = 144
PLACES = LENGTH - ROLL + 1
#: At the ends of repeats, sections have at most this many string starts.
SHORT = 16
#: Texts are worked on in stretches of this many string starts.
STRETCH = 1 << 20
#: Texts are parsed in pieces of this size; each byte takes about sixty bytes of memory meanwhile.
PIECE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(2)
LETTERS = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


class Hashes:
    """64-bit hashes of any span of some bytes, in constant time each."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(Hashes.powers) <= len(data):
            size = 1 + max(len(data), STRETCH + LENGTH)
            factors = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
            factors[:, 0] = 1
            Hashes.powers, Hashes.inverses = np.cumprod(factors, axis=1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * self.inverses[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return w.mix((self.sums[end] - self.sums[start]) * self.powers[start] + (end - start).astype(np.uint64))


def triggers(hashes: Hashes) -> np.ndarray:
    """For each string start the first position in the string whose ROLL next bytes have the least hash."""
    sums = hashes.sums
    count = len(sums) - ROLL
    roll = (sums[ROLL:] - sums[:-ROLL]) * hashes.powers[:count]
    roll = (roll ^ (roll >> np.uint64(29))) * np.uint64(BASE)
    # The position fills the lower half, so that the least value names it.
    least, width = roll >> np.uint64(32) << np.uint64(32) | np.arange(count, dtype=np.uint64), 1
    while width < PLACES:
        step = min(width, PLACES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def stretches(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into stretches of at most STRETCH string starts: text, first and last byte of each.

    Texts shorter than a string have none.
    """
    starts = np.diff(offsets) - LENGTH + 1
    count = np.maximum(0, -(-starts // STRETCH))
    text = np.repeat(np.arange(len(starts)), count)
    start = offsets[text] + STRETCH * w.ragged(np.zeros(len(count), np.int64), count)
    return text, start, np.minimum(start + STRETCH + LENGTH - 1, offsets[text + 1])


def sections(data: np.ndarray, offsets: np.ndarray, most: int, singly: bool) -> tuple[np.ndarray, ...]:
    """Sections of at most ``most`` string starts in some texts of at least LENGTH bytes.

    Returns the text of each, its first start, how many starts it has, and digests of its core and of all
    bytes that its strings cover. ``singly`` lists each start by itself, with the core of its section.
    """
    hashes = Hashes(data)
    at = triggers(hashes)
    # Sections end at fixed distances from the trigger, so equal strings lie in sections with equal cores.
    share = at - (at - np.arange(len(at))) // most * most
    head = np.append(True, (share[1:] != share[:-1]) | singly)
    head[offsets[:-1]] = True
    start = np.flatnonzero(head)
    text = np.searchsorted(offsets, start, "right") - 1
    last = offsets[text + 1] - LENGTH
    end = np.minimum(np.append(start[1:], len(at)), last + 1)
    start, end, text = (x[start <= last] for x in (start, end, text))
    core = hashes.of(share[start], share[start] - most + 1 + LENGTH)
    return text, start - offsets[text], end - start, core, hashes.of(start, end - 1 + LENGTH)


def parse(passages: DataFrame, most: int = PLACES, singly: bool = False) -> DataFrame:
    """The sections of all passages: ``text_key``, ``shift``, ``start`` in the text, ``width``, ``core`` and ``span``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, max_bytes=PIECE_BYTES):
            data, offsets = w.flat_bytes(part.column("text"))
            row, first, last = stretches(offsets)
            keys, shift = (part.column(k).to_numpy() for k in ("text_key", "shift"))
            for some in np.split(np.arange(len(row)), np.flatnonzero(np.diff(np.cumsum(last - first) // PIECE_BYTES)) + 1):
                if len(some):
                    size = last[some] - first[some]
                    text, start, width, core, span = sections(
                        data[w.ragged(first[some], size)], np.append(0, np.cumsum(size)), most, singly)
                    of = row[some][text]
                    yield pa.RecordBatch.from_pydict({
                        "text_key": keys[of], "shift": shift[of], "start": start + first[some][text] - offsets[of] + shift[of],
                        "width": width.astype(np.int32), "core": core.view(np.int64), "span": span.view(np.int64)})

    return passages.select("text_key", "shift", "text").mapInArrow(
        cut, "text_key long, shift long, start long, width int, core long, span long")


def packed(texts: DataFrame) -> DataFrame:
    """The same rows with ``text`` compressed, since shuffled texts take most of the disk, and its ``size`` in bytes.

    A null text becomes an empty one.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=1)
        for part in w.slices(batches):
            texts = [x.as_buffer() if x.is_valid else b"" for x in part.column("text")]
            yield pa.RecordBatch.from_pydict({
                **{k: part.column(k) for k in others}, "size": pa.array(map(len, texts), pa.int64()),
                "text": pa.array([codec.compress(x, asbytes=True) for x in texts], pa.binary())})

    others = [k for k in texts.columns if k != "text"]
    return texts.mapInArrow(pack, ", ".join([f"{k} long" for k in others] + ["size long", "text binary"]))


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[memoryview]]]:
    """Slices of the batches with their texts' bytes; a slice holds little more than SLICE_BYTES of them, or one text."""
    for batch in batches:
        size = batch.column("size").to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(size) // w.SLICE_BYTES)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(size)]):
            part = batch.slice(a, b - a)
            yield part, [memoryview(pa.decompress(x.as_buffer(), int(n), "zstd") if n else b"") for x, n in zip(part.column("text"), size[a:b])]


def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the strings of the listed sections cover; neighbouring sections share a passage."""
    for part, texts in unpacked(batches):
        rows = []
        for key, shift, data, listed in zip(*(part.column(k).to_pylist() for k in ("text_key", "shift")), texts, part.column("sections")):
            first, width = (listed.values.field(k).to_numpy() for k in range(2))
            rows += [(key, a, bytes(data[a - shift:b - shift - 1 + LENGTH])) for a, b in zip(*(x.tolist() for x in merged(first, first + width)))]
        yield pa.RecordBatch.from_pydict({k: pa.array(x, kind) for k, x, kind in zip(
            ("text_key", "shift", "text"), zip(*rows), (pa.int64(), pa.int64(), pa.binary()))})


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a table. Joins with it can split a frequent key, which joins with a grouping cannot."""
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def settle(passages: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Ranges of sections that occur twice, and the passages of sections that can still hold repeated strings."""
    parsed = parse(passages, most)
    often = stored(parsed.groupBy("core").agg(F.count("*").alias("count"), (F.min("span") < F.max("span")).alias("mixed"))
                   .where("count > 1").select("core", "mixed"), "repeated_cores")
    found = stored(parsed.join(often, "core").withColumn("place", F.xxhash64("text_key", "start")), "repeated_sections")

    # Strings of sections that differ can still be equal. One place stands for all that hold a section.
    spans = stored(found.groupBy("core", "span").agg(F.count("*").alias("copies"), F.min("place").alias("chosen")), "distinct_sections")
    settled = stored(found.join(spans, ["core", "span"]).select(
        "text_key", "shift", "start", "width", F.expr("copies > 1").alias("copied"), F.expr("mixed and place = chosen").alias("open"))
        .where("copied or open"), "settled_sections")
    copied = settled.where("copied").select("text_key", "start", (F.col("start") + F.col("width") - 1 + LENGTH).alias("end"))

    # Copies of a text all give their passages, which is right: its strings do repeat.
    asked = settled.where("open").groupBy("text_key", "shift").agg(F.collect_set(F.struct("start", "width")).alias("sections"))
    cut = packed(passages).join(asked, ["text_key", "shift"]).mapInArrow(cut_passages, "text_key long, shift long, text binary")
    return copied, stored(cut, "open_passages")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``text_key``, ``start`` and ``end`` of bytes covered by repeated strings; these ranges can overlap."""
    copied, ends = settle(docs.select("text_key", F.lit(0).cast("long").alias("shift"), "text"), PLACES)
    copied_short, ends = settle(ends, SHORT)
    strings = parse(ends, SHORT, singly=True)
    again = strings.groupBy("core", "span").count().where("count > 1")
    single = strings.join(again, ["core", "span"], "left_semi").select("text_key", "start", (F.col("start") + LENGTH).alias("end"))
    return copied.unionByName(copied_short).unionByName(single)


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as separate ranges in order; ranges that touch become one."""
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(end[order])
    head = np.append(True, start[1:] > reach[:-1])
    return start[head], reach[np.append(head[1:], True)]


def cut_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the listed ranges out of each text."""
    for part, texts in unpacked(batches):
        spans, kept = [], []
        for data, listed in zip(texts, part.column("ranges")):
            start, end = np.zeros((2, 0), np.int64)
            if listed.is_valid:
                start, end = merged(*(listed.values.field(k).to_numpy() for k in range(2)))
            spans.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())])
            kept.append(b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)])))
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary())})


def cut_long_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the byte ranges ``removed`` from its text, and the bytes ``kept``.

    A range can begin or end inside a character, so the bytes kept need not be valid UTF-8.
    """
    docs = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    ranges = repeated_strings(docs).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return (packed(docs).join(ranges, "text_key", "left").select("doc_id", "size", "text", "ranges")
            .mapInArrow(cut_ranges, "doc_id long, removed array<struct<start: long, end: long>>, kept binary"))


def long_repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document its bytes, the bytes and ranges removed, and the digest of what is kept."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return cut_long_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def long_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts the long repeats out of every document of ``documents``."""
    return long_repeat_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
