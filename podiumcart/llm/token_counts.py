"""Token counts of whole texts with a public tokenizer's own library.

Texts are cut wherever white space follows a character that is none: a byte-level tokenizer
always starts a new piece there and its special tokens hold no white space, so the parts have as
many tokens as the whole. Equal parts are encoded once per slice of a batch, in calls of about
equal bytes, and only lengths are kept. A null text counts as empty.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from podiumcart.llm import words as w

MAX_TOKENS = 1024
CALL_BYTES = 1 << 20
MAX_REMEMBERED = 1 << 19

#: Bytes after which white space starts a new part, and first bytes of two-byte letters.
_PLAIN = np.zeros(256, bool)
_PLAIN[0x21:0x7F] = True
_LEAD = np.zeros(256, bool)
_LEAD[0xC3:0xE0] = True


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer in a ``.json`` file, once per Python worker, with one thread and nothing cut off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the parts of all texts; a part never crosses the end of a text."""
    data = data[:offsets[-1]]
    cut = w.IS_SPACE[data]
    after = _PLAIN[data]
    after[1:] |= _LEAD[data[:-1]] & (data[1:] >= 0x80)
    cut[1:] &= after[:-1]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(cut)
    return start, np.append(start[1:], len(data))[:len(start)]


def count_tokens(texts: pa.Array, tokenizer, remembered: dict[int, int] | None = None) -> np.ndarray:
    """Tokens of each text, without begin, end or other added tokens.

    ``remembered`` holds the counts of parts seen in earlier calls, by hash.
    """
    remembered = {} if remembered is None else remembered
    data, offsets = w.flat_bytes(texts)
    start, end = safe_parts(data, offsets)
    hashes, first, part = np.unique(w.hash_spans(data, start, end), return_index=True, return_inverse=True)
    counts = np.array([remembered.get(h, -1) for h in hashes.tolist()], np.int64)
    new = np.flatnonzero(counts < 0)
    size = np.cumsum((end - start)[first[new]])
    for rows in np.split(new, np.flatnonzero(np.diff(size // CALL_BYTES)) + 1):
        spans = zip(start[first[rows]].tolist(), end[first[rows]].tolist())
        found = tokenizer.encode_batch_fast([data[a:b].tobytes().decode() for a, b in spans],
                                            add_special_tokens=False)
        counts[rows] = [len(x) for x in found]
    if len(remembered) > MAX_REMEMBERED:
        remembered.clear()
    remembered.update(zip(hashes[new].tolist(), counts[new].tolist()))
    text = np.searchsorted(offsets, start, "right") - 1
    return np.bincount(text, counts[part], len(texts)).astype(np.int64)


def token_counts(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether it has over ``max_tokens``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, remembered = load_tokenizer(tokenizer_file), {}
        for part in w.slices(batches):
            tokens = count_tokens(part.column("text"), tokenizer, remembered)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_bytes": np.diff(w.flat_bytes(part.column("text"))[1]),
                "n_tokens": tokens, "over_limit": tokens > max_tokens})

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the byte-level tokens of every document of ``documents``."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
