"""Quality rules on how much of a text repeats itself.

Rolling hashes of several n-gram lengths tell which words lie inside an n-gram that the text
holds twice or more; the share of characters in such words, and in repeated lines, decides.
All counts are over whole texts. A null or empty text has no words and fails the base rules. Repeated rows are rated
each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from podiumcart.llm import words as w

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: Largest share of the characters in words that may lie in repeated n-grams, by n. Good texts of one to a few
#: paragraphs were measured to reach 0.28, 0.28 and 0.17.
MAX_COVERED = {5: 0.35, 7: 0.33, 10: 0.25}
#: The same for lines equal to an earlier line.
MAX_LINE_COVERED = 0.30
#: Symbols such as # and | per word, for ``keep_varied`` only.
MAX_SYMBOLS_PER_WORD = 0.10
MIN_WORDS = 50

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "line_cover double, gram_cover double, base_failed boolean, kept boolean")


def repeats(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which of those occurred before."""
    keys = values ^ w.mix(text.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    twice = twice[np.diff(twice, prepend=twice[:1] ^ np.uint64(1)) != 0]
    found = np.zeros(len(keys), bool)
    again = np.zeros(len(keys), bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        found = twice[at] == keys
        rows = np.flatnonzero(found)
        again[rows] = True
        again[rows[np.unique(keys[rows], return_index=True)[1]]] = False
    return found, again


def covered_words(words: w.Words, hashes: np.ndarray, n: int) -> np.ndarray:
    """Words that lie in an ``n``-gram found twice or more in their text."""
    at = w.whole_grams(words, n)
    at = at[repeats(hashes[at], words.text[at])[0]]
    edges = np.bincount(at, minlength=len(words.start) + 1) - np.bincount(at + n, minlength=len(words.start) + 1)
    return np.cumsum(edges[:-1]) > 0


def lines(words: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line that holds a word."""
    first = np.zeros(len(words.data) - 7, bool)
    first[1:] = words.data[:-8] == 10
    first[words.offsets] = True
    start = np.flatnonzero(first[:-1])
    end = np.append(start[1:], len(words.data) - 8)[:len(start)]
    end -= (words.data[end - 1] == 10) & (end > start)
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[filled], end[filled]
    return start, end, np.searchsorted(words.offsets, start, "right") - 1


def measure(texts: pa.Array, max_covered: Mapping[int, float] = MAX_COVERED) -> dict[str, np.ndarray]:
    """The columns of ``SCHEMA`` for whole texts."""
    words = w.scan(texts)
    letters = np.concatenate([[0], np.cumsum((words.data[:-8] & 0xC0) != 0x80)])
    chars = letters[words.end] - letters[words.start]
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[words.data[:-8]])])
    n_words, word_chars = words.per_text(), words.per_text(chars)
    n_symbols = symbols[words.offsets[1:]] - symbols[words.offsets[:-1]]

    start, end, text = lines(words)
    again = repeats(w.hash_spans(words.data, start, end), text)[1]
    some = np.maximum(word_chars, 1)
    line_chars = (letters[end] - letters[start]) * again
    line_cover = np.minimum(words.per_text(line_chars, text) / some, 1.0)

    hashes, gram_cover, too_much = None, np.zeros(words.texts), line_cover > MAX_LINE_COVERED
    for n in range(1, max(3, *max_covered) + 1):
        hashes = w.grams(words, n, hashes)
        if n == 3:
            n_repeat_words = words.per_text(covered_words(words, hashes, 3))
        if n in max_covered:
            cover = words.per_text(chars * covered_words(words, hashes, n)) / some
            gram_cover = np.maximum(gram_cover, cover)
            too_much |= cover > max_covered[n]
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > 50 * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
            "n_dup_lines": words.per_text(again, text), "n_repeat_words": n_repeat_words,
            "line_cover": line_cover, "gram_cover": gram_cover,
            "base_failed": failed, "kept": ~failed & ~too_much}


def repetition_rules(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the counts, the shares of repeated characters, the verdict."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | measure(part.column("text")))

    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id long, {SCHEMA}")


def keep_varied(docs: DataFrame, max_symbols_per_word: float = MAX_SYMBOLS_PER_WORD) -> DataFrame:
    """The documents that pass the rules and don't consist of symbols to a large part, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            found = measure(part.column("text"))
            yield part.filter(pa.array(found["kept"] & (found["n_symbols"] <= max_symbols_per_word * found["n_words"])))

    return docs.mapInArrow(keep, docs.schema)


def repetition_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates every document of ``documents``."""
    return repetition_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
