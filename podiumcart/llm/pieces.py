"""Encoding and decoding with a SentencePiece byte-pair model, vectorised over whole batches.

The model file gives the pieces and their scores. Texts are cut where no piece can reach across,
equal parts are encoded once, and all parts are merged together: flat arrays hold their symbols,
every round finds each part's best pair and merges it, and parts without a pair leave the arrays.
Parts of over LONG_PART characters, which would take a round for almost every character, are merged
one by one with a queue of pairs.
Ids equal those of the sentencepiece library. A null text counts as empty.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcart.llm import words as w

MAX_REMEMBERED = 1 << 19
LONG_PART = 512
BLANK = "▁"
NEVER = np.iinfo(np.int64).max


class PieceModel:
    """Tables of one model file: pairs that merge, the order of merges, and the bytes of each piece."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        self.end_id, self.unknown_id, self.size = model.eos_id(), model.unk_id(), model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(self.size) if model.is_byte(i)}
        normal = {names[i]: i for i in range(self.size)
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        # Characters that only occur inside longer pieces need symbols of their own.
        symbols = dict(normal)
        for c in sorted({c for name in normal for c in name} - set(normal)):
            symbols[c] = self.size + len(symbols) - len(normal)
        self.char_symbols = {ord(name): i for name, i in symbols.items() if len(name) == 1}
        self.code_points = np.array(sorted(self.char_symbols), np.int64)
        self.code_symbols = np.array([self.char_symbols[c] for c in self.code_points.tolist()], np.int64)

        score = {name: model.get_score(i) for name, i in normal.items()}
        self.rank = np.full(self.size, NEVER)
        ids = np.array(list(normal.values()))
        self.rank[ids] = np.unique([-s for s in score.values()], return_inverse=True)[1]
        # Pieces of which only the leftmost pair may merge in a round; pieces of equal rank are such.
        self.alone = np.isin(self.rank, np.flatnonzero(np.bincount(self.rank[ids]) > 1))
        pairs = {}
        for name, i in normal.items():
            for k in range(1, len(name)):
                head, tail = name[:k], name[k:]
                if head in symbols and tail in symbols:
                    pairs[symbols[head] * (2 * self.size) + symbols[tail]] = i
                for part in (head, tail):
                    if part in normal and score[name] >= score[part]:
                        self.alone[normal[part]] = True
        self.pairs, self.rank_list = pairs, self.rank.tolist()
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)

        self.maybe = np.zeros(1 << 20, bool)  # hashes of the pair keys, to skip most searches
        self.maybe[self.hashed(self.pair_keys)] = True

        used = {c for name in normal if len(name) > 1 for c in name}
        self.apart = np.array([c < 0x80 and chr(c) not in used and c != 0x20 for c in range(256)])
        raw = [b"" if model.is_control(i) else names[i].replace(BLANK, " ").encode() for i in range(self.size)]
        raw[self.unknown_id] = " ⁇ ".encode()
        for value, i in self.byte_ids.items():
            raw[i] = bytes([value])
        self.raw_size = np.array([len(x) for x in raw])
        self.raw_start = np.cumsum(self.raw_size) - self.raw_size
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.is_raw_byte = np.isin(np.arange(self.size), list(self.byte_ids.values()))
        self.forget()

    def forget(self) -> None:
        """Empties the store of encoded parts."""
        self.seen: dict[int, int] = {}
        self.seen_start = self.seen_size = self.seen_ids = np.zeros(0, np.int64)

    @staticmethod
    def hashed(keys: np.ndarray) -> np.ndarray:
        return (keys * np.int64(0x1E3779B97F4A7C15)) >> np.int64(44) & np.int64((1 << 20) - 1)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two symbols form, or -1."""
        keys = left * (2 * self.size) + right
        out = np.full(len(keys), -1)
        rows = np.flatnonzero(self.maybe[self.hashed(keys)] & (left >= 0) & (right >= 0))
        keys = keys[rows]
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        out[rows] = np.where(self.pair_keys[at] == keys, self.pair_ids[at], -1)
        return out

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merges the symbols of one part, always the best pair, the leftmost first."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j >= 0 and symbols[i] is not None and symbols[i] >= 0 and symbols[j] >= 0:
                joined = self.pairs.get(symbols[i] * (2 * self.size) + symbols[j])
                if joined is not None:
                    heapq.heappush(queue, (self.rank_list[joined], i, symbols[i], symbols[j]))

        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i] = self.pairs[left * (2 * self.size) + right]
            symbols[j] = None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [s for s in symbols if s is not None]

    def merge_parts(self, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of all parts until no pair is left; returns symbols and parts in order.

        A pair of the lowest rank in its part merges, the leftmost first. All its occurrences merge in
        one round, unless the new piece could form a better pair with a neighbour: then only the first.
        """
        done = []
        size = np.bincount(part) if len(part) else part
        long = size[part] > LONG_PART
        for i in np.flatnonzero(size > LONG_PART):
            merged = np.array(self.merge_long(symbols[part == i].tolist()), np.int64)
            done.append((merged, np.full(len(merged), i)))
        symbols, part = symbols[~long], part[~long]
        while len(symbols):
            joined = np.full(len(symbols), -1)
            joined[:-1] = np.where(part[:-1] == part[1:], self.merged(symbols[:-1], symbols[1:]), -1)
            rank = np.where(joined >= 0, self.rank[joined], NEVER)
            head = np.flatnonzero(np.diff(part, prepend=-1))
            size = np.diff(head, append=len(part))
            best = np.repeat(np.minimum.reduceat(rank, head), size)
            over = best == NEVER
            if over.any():
                done.append((symbols[over], part[over]))
            take = (rank == best) & ~over
            at = np.flatnonzero(take)
            # In a run of overlapping pairs every second one merges.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            first = np.diff(part[at], prepend=-1) != 0
            lone = np.repeat(self.alone[joined[at[first]]], np.diff(np.flatnonzero(first), append=len(at)))
            at = at[np.where(lone, first, place % 2 == 0)]
            symbols = symbols.copy()
            symbols[at] = joined[at]
            keep = ~over
            keep[at + 1] = False
            symbols, part = symbols[keep], part[keep]
        if not done:
            return symbols, part
        symbols, part = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(part, kind="stable")
        return symbols[order], part[order]

    def encode_parts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of byte spans without begin or end ids, flat, and how many each span has."""
        size = end - start
        flat = data[w.ragged(start, size)]
        chars = np.frombuffer(flat.tobytes().decode().replace(" ", BLANK).encode("utf-32-le"), np.uint32).astype(np.int64)
        part = np.repeat(np.arange(len(start)), size)[(flat & 0xC0) != 0x80]
        at = np.minimum(np.searchsorted(self.code_points, chars), len(self.code_points) - 1)
        symbols = np.where(self.code_points[at] == chars, self.code_symbols[at], -1 - chars)
        symbols, part = self.merge_parts(symbols, part)
        other = (symbols < 0) | (symbols >= self.size)
        if other.any():  # characters that are no piece become their bytes
            back = {i: c for c, i in self.char_symbols.items() if i >= self.size}
            spelled = [self.spell(back.get(s, -1 - s)) if odd else [s]
                       for s, odd in zip(symbols.tolist(), other.tolist())]
            part = np.repeat(part, [len(x) for x in spelled])
            symbols = np.array([i for x in spelled for i in x], np.int64)
        return symbols, np.bincount(part, minlength=len(start))

    def spell(self, code_point: int) -> list[int]:
        """The ids of the bytes of a character that is no piece."""
        return [self.byte_ids.get(b, self.unknown_id) for b in chr(code_point).encode()] if self.byte_ids \
            else [self.unknown_id]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of whole texts, each followed by the end id."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), BLANK, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts,
                           pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts,
                                                       pa.scalar("", pa.large_string())))
        data, offsets = w.flat_bytes(texts)
        body = data[:-8]
        cut = self.apart[body]
        cut[1:] |= self.apart[body[:-1]] | ((body[1:] == 0x20) & (body[:-1] != 0x20))
        cut[offsets[:-1][offsets[:-1] < len(body)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(body))[:len(start)]

        hashes, first, part = np.unique(w.hash_spans(data, start, end), return_index=True, return_inverse=True)
        if len(self.seen) > MAX_REMEMBERED:
            self.forget()
        row = np.array([self.seen.get(h, -1) for h in hashes.tolist()], np.int64)
        new = np.flatnonzero(row < 0)
        if len(new):
            ids, size = self.encode_parts(data, start[first[new]], end[first[new]])
            row[new] = np.arange(len(new)) + len(self.seen_size)
            self.seen.update(zip(hashes[new].tolist(), row[new].tolist()))
            self.seen_start = np.append(self.seen_start, np.cumsum(size) - size + len(self.seen_ids))
            self.seen_size = np.append(self.seen_size, size)
            self.seen_ids = np.append(self.seen_ids, ids)

        row = row[part]
        flat = self.seen_ids[w.ragged(self.seen_start[row], self.seen_size[row])]
        text = np.searchsorted(offsets, start, "right") - 1
        ends = np.cumsum(np.bincount(text, self.seen_size[row], len(texts)).astype(np.int64))
        flat = np.insert(flat, ends, self.end_id)
        ends += np.arange(1, len(ends) + 1)
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), flat.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids; the blank that encoding puts first is taken off again."""
        flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        count = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        size = self.raw_size[flat]
        data = self.raw[w.ragged(self.raw_start[flat], size)]
        at = np.append(0, np.cumsum(count))
        offsets = np.append(0, np.cumsum(size))[at]
        blank = np.flatnonzero((offsets[:-1] < offsets[1:]) & (np.append(data, 0)[offsets[:-1]] == 0x20))
        shown = blank[self.raw_size[flat[at[blank]]] > 0]
        data = np.delete(data, offsets[:-1][shown])
        offsets = offsets - np.append(0, np.cumsum(np.bincount(shown, minlength=len(ids))))
        try:
            data.tobytes().decode()
        except UnicodeDecodeError:  # ids of bytes that form no character
            raw = data.tobytes()
            return pa.array([raw[a:b].decode(errors="replace") for a, b in zip(offsets, offsets[1:])], pa.large_string())
        return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


@lru_cache(maxsize=1)
def load_pieces(path: str) -> PieceModel:
    """The model of a file, once per Python worker."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: ``doc_id``, the ``ids`` of its whole text and the text ``decoded`` from them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pieces(model_file)
        for part in w.slices(batches):
            ids = model.encode(part.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": ids,
                                              "decoded": model.decode(ids).cast(pa.string())})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def model_path() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``ids``, and ``exact``, whether they decode to the text.

    Only a text with the character that stands for a blank in pieces comes back changed.
    """
    model_file = model_file or model_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pieces(model_file)
        for part in w.slices(batches):
            ids = model.encode(part.column("text"))
            same = pc.equal(model.decode(ids), pc.fill_null(part.column("text").cast(pa.large_string()), ""))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": ids, "exact": same})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, exact boolean")


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Number of ids, and digests of the ids and of the decoded text, per document."""
    return encode_pieces(docs, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document of ``documents``."""
    return piece_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path())
