"""Near copies: documents whose sets of five-word shingles are alike, found without comparing all pairs.

1. Every text gets its set of distinct shingles (whole text, lower case A-Z), a digest of the set and
   a MinHash signature of SLOTS values of BITS bits. Texts with equal sets become one class.
2. Half of a signature is cut into chunks of five slots, and each class is filed under all choices of four
   slots of a chunk. A pair with a Jaccard similarity of 0.8 agrees on none of them with a probability of
   about 1 in 40,000, and differs in more than MAX_APART slots with one of about 1 in 11,000.
3. Classes filed together are compared with one of them at a time. They form families that hold
   every pair within MAX_APART slots of each other.
4. Within families, links are confirmed on the full sets. Components of the confirmed links are groups.

A text of fewer than five words has its whole sequence as its only shingle. A null text or one without words has
no shingles and stays alone. Rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.llm import words as w
from podiumcart.llm.components import components
from podiumcart.session import checkpoint_root

SHINGLE = 5
SIMILAR_PERCENT = 85
CHUNKS, CHUNK = 8, 5
SLOTS = 2 * CHUNKS * CHUNK
BITS = 14
MAX_APART = 30
#: Families with more shingles than this are compared in pairs of blocks.
BLOCK_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(1)
FACTORS = _RANDOM.integers(1, 1 << 63, SLOTS, np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _RANDOM.integers(0, 1 << 63, SLOTS, np.uint64)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, flat, and how many each text has."""
    words = w.scan(texts, lower=True)
    hashes = None
    for n in range(1, SHINGLE + 1):
        hashes = w.grams(words, n, hashes)
    at = w.whole_grams(words, SHINGLE)
    counts = words.per_text()
    hashes, text = hashes[at], words.text[at]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        first = np.searchsorted(words.text, short)
        size = counts[short]
        place = w.ragged(np.zeros(len(short), np.int64), size).astype(np.uint64)
        spread = w.mix(words.hash[w.ragged(first, size)] + place)
        hashes = np.append(hashes, np.add.reduceat(spread, np.cumsum(size) - size))
        text = np.append(text, short)
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.uint16 if words.texts < 1 << 16 else np.int64), kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=words.texts)


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of SLOTS short numbers per text that has shingles."""
    start = (np.cumsum(counts) - counts)[counts > 0]
    out = np.zeros((len(start), SLOTS), np.uint16)
    for k in range(SLOTS if len(start) else 0):
        least = np.minimum.reduceat(hashes * FACTORS[k] + TERMS[k], start)
        out[:, k] = w.mix(least) & np.uint64((1 << BITS) - 1)
    return out


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of shingles, two digests of the set and the signature."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            hashes, counts = shingle_sets(part.column("text"))
            some = counts > 0
            start = (np.cumsum(counts) - counts)[some]
            digests = np.zeros((2, len(counts)), np.uint64)
            if len(start):
                digests[0, some] = np.add.reduceat(w.mix(hashes), start)
                digests[1, some] = np.add.reduceat(w.mix(hashes ^ TERMS[0]), start)
            signed = np.full(len(counts), None, object)
            signed[some] = [row.tobytes() for row in signatures(hashes, counts)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_shingles": counts, "one": digests[0].view(np.int64),
                "two": digests[1].view(np.int64), "signature": pa.array(signed, pa.binary())})

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        draw, "doc_id long, n_shingles long, one long, two long, signature binary")


def signed_rows(column: pa.Array, kind: type = np.uint16) -> np.ndarray:
    """Signatures of a binary column as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, SLOTS)


def file_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class once for every four slots of every chunk, with the low byte of each slot."""
    for batch in batches:
        slots = signed_rows(batch.column("signature")).astype(np.int64)
        low = pa.array([row.tobytes() for row in slots.astype(np.uint8)], pa.binary())
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK):
                key = np.full(len(slots), chunk * CHUNK + left_out)
                for k in range(CHUNK):
                    if k != left_out:
                        key = key << BITS | slots[:, chunk * CHUNK + k]
                yield pa.RecordBatch.from_pydict({"key": key, "doc_id": batch.column("doc_id"),
                                                  "signature": low})


def joined(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links that reach a smaller node, and the smallest that each reaches."""
    nodes, ends = np.unique(links, return_inverse=True)
    one, two = ends.reshape(-1, 2).T
    reach = np.arange(len(nodes))
    while (reach[one] != reach[two]).any():
        least = np.minimum(reach[one], reach[two])
        np.minimum.at(reach, reach[one], least)
        np.minimum.at(reach, reach[two], least)
        reach = reach[reach]
    moved = reach != np.arange(len(nodes))
    return nodes[moved], nodes[reach[moved]]


def near_in_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all classes of a file that differ in at most MAX_APART slots, one for each class.

    In each round the class of the smallest id in every file is compared with the others, so that files
    of one large family agree on few such classes and the links stay few. Those within MAX_APART
    slots are done: whatever is as near to them is within twice that of the first, and is linked too.
    """
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    key, ids = table["key"].to_numpy(), table["doc_id"].to_numpy()
    order = np.lexsort((ids, key))
    key = key[order]
    twin = np.zeros(len(key), bool)
    twin[1:] = key[1:] == key[:-1]
    twin[:-1] |= twin[1:]
    order, key = order[twin], key[twin]
    ids, slots = ids[order], signed_rows(table["signature"].take(pa.array(order)), np.uint8)
    del table, rows
    left, links = np.arange(len(key)), []
    while len(left):
        head = np.flatnonzero(np.diff(key[left], prepend=key[left[0]] - 1))
        first = np.repeat(left[head], np.diff(head, append=len(left)))
        apart = np.concatenate([(slots[a] != slots[b]).sum(axis=1) for a, b in
                                zip(np.array_split(left, 1 + len(left) // 100_000), np.array_split(first, 1 + len(left) // 100_000))])
        near = (apart <= 2 * MAX_APART) & (left != first)
        links.append(np.stack([ids[first[near]], ids[left[near]]], axis=1))
        left = left[apart > MAX_APART]
    nodes, smallest = joined(np.concatenate(links)) if links else (ids[:0], ids[:0])
    yield pa.RecordBatch.from_pydict({"a": smallest, "b": nodes})


def confirmed(group: pa.Table, similar_percent: int) -> pa.Table:
    """Links between texts of one group that are similar on their full sets.

    A text is compared with all texts that no link has reached yet, so the links join whatever
    is connected without listing every pair.
    """
    ids = group["doc_id"].to_numpy()
    hashes, counts = shingle_sets(group["text"])
    known, number, often = np.unique(hashes, return_inverse=True, return_counts=True)
    start = np.cumsum(counts) - counts
    alone = np.add.reduceat(often[number] == 1, start) if len(hashes) else counts
    # Shingles found nowhere else bound the similarity with any other text.
    left = np.flatnonzero(100 * (counts - alone) >= similar_percent * counts)
    links = []
    queue: list[int] = []
    flat = number[w.ragged(start[left], counts[left])]
    here = np.zeros(len(known), bool)
    while len(left):
        if not queue:
            queue.append(int(left[0]))
            flat, left = flat[counts[left[0]]:], left[1:]
            continue
        i = queue.pop()
        own = number[start[i]:start[i] + counts[i]]
        here[own] = True
        size = counts[left]
        both = np.add.reduceat(here[flat], np.cumsum(size) - size, dtype=np.int64)
        here[own] = False
        linked = 100 * both >= similar_percent * (size + counts[i] - both)
        if linked.any():
            links += [(ids[i], ids[j]) for j in left[linked]]
            queue += left[linked].tolist()
            flat, left = flat[np.repeat(~linked, size)], left[~linked]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def near_copies(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Links join documents with a Jaccard similarity of at least ``similar_percent``, which can be 80 or more.
    ``component_id`` is the smallest id that links reach; ``kept`` marks the document that has it.
    """
    checkpoint_root(docs.sparkSession)
    sketches = sketch(docs).checkpoint()
    sets = ["n_shingles", "one", "two"]
    classes = (sketches.where("n_shingles > 0").groupBy(*sets)
               .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")).checkpoint())
    members = classes.select(F.col("first_id").alias("doc_id"), "signature", "n_shingles")

    files = members.select("doc_id", "signature").mapInArrow(file_keys, "key long, doc_id long, signature binary")
    families = components(files.repartition("key").mapInArrow(near_in_files, "a long, b long"))

    sized = members.join(families.withColumnRenamed("node", "doc_id"), "doc_id").select("doc_id", "component", "n_shingles")
    blocks = sized.groupBy("component").agg((1 + F.floor(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    # A block meets every block of its family once; a family of one block is one group.
    placed = (sized.join(blocks, "component").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("doc_id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = (docs.select("doc_id", "text").join(placed, "doc_id").groupBy("component", "low", "high")
             .applyInArrow(lambda group: confirmed(group, similar_percent), "a long, b long"))
    groups = components(links).select(F.col("node").alias("first_id"), "component")

    named = classes.join(groups, "first_id", "left").select(
        *sets, F.coalesce("component", "first_id").alias("component_id"))
    return (sketches.join(named, sets, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def keep_one_of_each(docs: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents without the near copies of a document with a smaller id, with all their columns.

    Of rows with the same id and text one stays.
    """
    copies = near_copies(docs, similar_percent).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups the near copies among ``documents``."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
