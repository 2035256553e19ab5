"""Aligning the tokens of two tokenizers over the same bytes, and counting which tokens meet.

Both tokenizers encode each text with a blank before it. Where tokens of both end at the same byte, they
are cut into groups. Two tokens are linked where their bytes overlap.

1. Texts are cut where both tokenizers always start a new token, and each distinct part is encoded once.
2. The ends of both token sequences are compared at the current shift between their indexes. Probes of doubled
   length skip stretches in which every token has one partner; where ends differ, tokens are taken
   one at a time until both sides meet again, which gives the next shift.
3. A block of documents keeps the distinct pairs it holds, in how many documents each occurs, and
   per document the places of its pairs in that list. The counts of all blocks are summed, and every block gets
   back those of its own pairs: nothing is held whole in one place.

A text that is null, empty or not restored by its tokens has no tokens and no groups. Repeated rows count
as documents of their own; a null id stays null.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.llm import words as w
from podiumcart.llm.pieces import load_pieces, model_path
from podiumcart.llm.token_counts import safe_parts
from podiumcart.session import run_folder

MAX_REMEMBERED = 1 << 19

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
BLOCK = f"block long, {DOCUMENT}, groups_sha256 string, places array<int>, links array<int>, pairs array<long>, documents array<long>"
RESULT = f"{DOCUMENT}, n_best long, count_sum long, groups_sha256 string"


def common_ends(one: list[int], two: list[int]) -> tuple[list[int], list[int]]:
    """For each group, the index after its last token in both sequences of token ends.

    Both sequences grow and end at the same byte.
    """
    ends_one, ends_two = [], []
    i = j = 0
    while i < len(one):
        run, step = 0, 1
        while one[i + run:i + run + step] == two[j + run:j + run + step] and i + run < len(one):
            run, step = run + step, 2 * step
        # The last probe failed or passed the end: halve it until the run's exact length is known.
        run = min(run, len(one) - i)
        while step > 1:
            step //= 2
            if i + run + step <= len(one) and one[i + run:i + run + step] == two[j + run:j + run + step]:
                run += step
        ends_one.extend(range(i + 1, i + run + 1))
        ends_two.extend(range(j + 1, j + run + 1))
        i, j = i + run, j + run
        if i == len(one):
            break
        while one[i] != two[j]:
            if one[i] < two[j]:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        ends_one.append(i)
        ends_two.append(j)
    return ends_one, ends_two


class Aligner:
    """Encodes and aligns distinct parts of texts, and remembers them for later ones."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.bytewise = Tokenizer.from_file(byte_file)
        self.bytewise.no_truncation()
        self.bytewise.no_padding()
        self.bytewise.encode_special_tokens = True
        # Every character of a byte-level token stands for one byte.
        names = [self.bytewise.id_to_token(i) or "" for i in range(self.bytewise.get_vocab_size())]
        self.byte_sizes = np.array([len(x) for x in names])
        self.pieces = load_pieces(piece_file)
        self.forget()

    def forget(self) -> None:
        self.seen: dict[int, int] = {}
        self.texts: list[str] = []
        self.facts = np.zeros((0, 5), np.int64)  # tokens of both sides, groups, links, whether restored
        self.first = np.zeros(0, np.int64)
        self.pairs = np.zeros(0, np.int64)

    def parts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of parts at whose borders both tokenizers start a new token."""
        body = data[:offsets[-1]]
        apart = self.pieces.apart
        cut = apart[body]
        cut[1:] |= apart[body[:-1]] | ((body[1:] == 0x20) & (body[:-1] != 0x20))
        cut[offsets[:-1][offsets[:-1] < len(body)]] = True
        start = safe_parts(data, offsets)[0]
        start = start[cut[start]]
        return start, np.append(start[1:], len(body))[:len(start)]

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encodes and aligns new parts, given as byte spans."""
        size = end - start
        spans = [data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]
        found = [x.ids for x in self.bytewise.encode_batch_fast([x.decode() for x in spans], add_special_tokens=False)]
        n_one = np.array([len(x) for x in found])
        one = np.array([i for x in found for i in x], np.int64)
        two, n_two = self.pieces.encode_parts(data, start, end)

        raw_size = self.pieces.raw_size[two]
        part_two = np.repeat(np.arange(len(start)), n_two)
        restored = np.bincount(part_two, raw_size, len(start)) == size
        same = self.pieces.raw[w.ragged(self.pieces.raw_start[two], raw_size)]
        ok = np.repeat(restored, n_two)
        flat = np.repeat(ok, raw_size)
        wrong = same[flat] != data[w.ragged(start[restored], size[restored])]
        restored[np.repeat(np.flatnonzero(restored), size[restored])[wrong]] = False

        # Parts that are not restored have no groups; the others are aligned as one long text.
        keep_one, keep_two = np.repeat(restored, n_one), np.repeat(restored, n_two)
        one, two = one[keep_one], two[keep_two]
        end_one, end_two = np.cumsum(self.byte_sizes[one]), np.cumsum(self.pieces.raw_size[two])
        last_one, last_two = common_ends(end_one.tolist(), end_two.tolist())
        both = np.union1d(end_one, end_two)
        pairs = one[np.searchsorted(end_one, both)] * self.pieces.size + two[np.searchsorted(end_two, both)]
        part_ends = np.cumsum(np.where(restored, size, 0))
        group_ends = end_one[np.array(last_one, np.int64) - 1]

        def per_part(ends: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(ends, part_ends, "right"), prepend=0)

        n_groups, n_links = per_part(group_ends), per_part(both)
        names_one, names_two = [str(i) for i in one.tolist()], [str(i) for i in two.tolist()]
        groups, i, j = [], 0, 0
        for to_one, to_two in zip(last_one, last_two):
            groups.append(f"{','.join(names_one[i:to_one])}|{','.join(names_two[j:to_two])}")
            i, j = to_one, to_two
        at = np.append(0, np.cumsum(n_groups)).tolist()
        self.texts += [";".join(groups[a:b]) for a, b in zip(at, at[1:])]
        self.facts = np.concatenate([self.facts, np.column_stack([np.where(restored, n_one, 0), np.where(restored, n_two, 0),
                                                                  n_groups, n_links, restored])])
        self.first = np.append(self.first, np.cumsum(n_links) - n_links + len(self.pairs))
        self.pairs = np.append(self.pairs, pairs)

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tokens, groups and links of each text, digests of its groups, and its pairs.

        Pairs come as numbers of texts, pairs (first id times the size of the second vocabulary, plus
        the second id) and how many links each has.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        data, offsets = w.flat_bytes(pc.if_else(pc.equal(pc.binary_length(texts), 0), texts,
                                                pc.binary_join_element_wise(blank, texts, nothing)))
        start, end = self.parts(data, offsets)
        hashes, first, part = np.unique(w.hash_spans(data, start, end), return_index=True, return_inverse=True)
        if len(self.seen) > MAX_REMEMBERED:
            self.forget()
        row = np.array([self.seen.get(h, -1) for h in hashes.tolist()], np.int64)
        new = np.flatnonzero(row < 0)
        if len(new):
            row[new] = np.arange(len(new)) + len(self.texts)
            self.seen.update(zip(hashes[new].tolist(), row[new].tolist()))
            self.learn(data, start[first[new]], end[first[new]])

        text = np.searchsorted(offsets, start, "right") - 1
        lost = np.bincount(text, self.facts[row[part], 4] == 0, len(texts)) > 0
        part, text = part[~lost[text]], text[~lost[text]]
        row_of = row[part]
        facts = np.stack([np.bincount(text, self.facts[row_of, k], len(texts)).astype(np.int64) for k in range(4)])
        strings = list(map(self.texts.__getitem__, row_of.tolist()))
        at = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        digests = [sha256(";".join(strings[a:b]).encode()).hexdigest() if a < b else "" for a, b in zip(at, at[1:])]

        held, times = np.unique(text * max(1, len(row)) + part, return_counts=True)
        text, part = np.divmod(held, max(1, len(row)))
        size = self.facts[row[part], 3]
        pairs = self.pairs[w.ragged(self.first[row[part]], size)]
        return facts, digests, (np.repeat(text, size), pairs, np.repeat(times, size))


@lru_cache(maxsize=1)
def load_aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of two tokenizers, once per Python worker."""
    return Aligner(byte_file, piece_file)


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of the weights of each."""
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    head = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[head], np.add.reduceat(weights, head) if len(head) else weights


def lists(values: np.ndarray, size: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), pa.array(values))


def align_blocks(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """A row per document, and a row per block with its pairs and the number of documents holding each."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_file, piece_file)
        schema = pa.schema([("block", pa.int64()), *((x.split()[0], pa.int64()) for x in DOCUMENT.split(", ")),
                            ("groups_sha256", pa.string()), ("places", pa.list_(pa.int32())), ("links", pa.list_(pa.int32())),
                            ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int64()))])
        for number, part in enumerate(w.slices(batches)):
            block = (TaskContext.get().partitionId() << 32) + number
            facts, digests, (text, pairs, times) = aligner.align(part.column("text"))
            known, place = np.unique(pairs, return_inverse=True)
            held, links = summed(text * max(1, len(known)) + place, times)
            text, place = np.divmod(held, max(1, len(known)))
            size = np.bincount(text, minlength=part.num_rows)
            rows = part.num_rows
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(rows, block)), part.column("doc_id").cast(pa.int64()), *map(pa.array, facts), pa.array(digests, pa.string()),
                lists(place.astype(np.int32), size), lists(links.astype(np.int32), size),
                pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.list_(pa.int64()))], schema=schema)
            yield pa.RecordBatch.from_pylist([{
                "block": block, "pairs": known, "documents": np.bincount(place, minlength=len(known))}], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(align, BLOCK)


def sum_counts(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds up the counts of the links of each document of a block."""
    count = np.zeros(pairs.num_rows, np.int64)
    best = np.zeros(pairs.num_rows, bool)
    place = pairs["place"].to_numpy()
    count[place], best[place] = pairs["count"].to_numpy(), pairs["is_best"].to_numpy()
    places = documents["places"].combine_chunks()
    text = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
    at = places.flatten().to_numpy()
    links = documents["links"].combine_chunks().flatten().to_numpy().astype(np.int64)
    total, often = np.zeros((2, len(places)), np.int64)
    np.add.at(total, text, count[at] * links)
    np.add.at(often, text, best[at] * links)
    own = {name: documents[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
    return pa.table({**own, "n_best": often, "count_sum": total}).select([x.split()[0] for x in RESULT.split(", ")])


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per document: tokens of both sides, groups, links, and how common its linked pairs are.

    A pair's count is the number of documents in which it is linked. ``count_sum`` adds the counts of all links, ``n_best``
    counts links with the highest count among the pairs of their first token. ``groups_sha256``
    is the digest of the groups, written as ``a1,a2|b1;a3|b2,b3``, or empty without tokens.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "aligned_tokens")
    align_blocks(docs, byte_file, piece_file).write.parquet(path)
    held = (spark.read.parquet(path).where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held"))
            .select("block", "place", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents")))
    counts = held.groupBy("pair").agg(F.sum("documents").alias("count"))
    first = F.expr(f"pair div {load_pieces(piece_file).size}")
    best = counts.groupBy(first.alias("first")).agg(F.max("count").alias("best"))
    counts = counts.withColumn("first", first).join(best, "first").select("pair", "count", (F.col("count") == F.col("best")).alias("is_best"))
    needed = held.join(counts, "pair").select("block", "place", "count", "is_best")
    documents = spark.read.parquet(path).where("pairs is null").drop("pairs", "documents")
    return documents.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(sum_counts, RESULT)


def align_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligns byte-level tokens with pieces over every document of ``documents``."""
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), model_path())
