"""Long repeats against a comparison of all strings of 400 bytes. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

from podiumcart.llm import long_repeats
from podiumcart.session import checkpoint_root

SCHEMA = "doc_id long, text string, text_key string, removed int"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß日", k=rng.randint(2, 7))) for _ in range(count))


def expected(texts: list[bytes]) -> list[tuple[list[tuple[int, int]], bytes]]:
    size = long_repeats.LENGTH
    often = Counter(x[i:i + size] for x in texts for i in range(len(x) - size + 1))
    out = []
    for x in texts:
        gone = bytearray(len(x) + 1)
        for i in range(len(x) - size + 1):
            if often[x[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        edges = [i for i in range(len(x) + 1) if gone[i] != (gone[i - 1] if i else 0)]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(c for c, g in zip(x, gone) if not g)))
    return out


def test_long_repeats_equal_all_strings(spark):
    rng = random.Random(5)
    shared = [words(i, 150) for i in range(4)]
    texts = [None, "", " ", "short", "x" * 399, "x" * 400, "x" * 900, "ab" * 700, "\n" * 500, "aab" * 300, words(90, 30) * 20]
    for i in range(40):
        passage = rng.choice(shared)
        cut = rng.randint(0, len(passage) // 2)
        texts.append(words(100 + i, rng.randint(1, 80)) + passage[cut:cut + rng.randint(100, 900)] + words(200 + i, rng.randint(0, 80)))
    texts += [texts[-1], texts[-1]]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, texts[12], None, None), (3, "short", "clash", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = long_repeats.cut_long_repeats(docs).collect()
    wanted = expected([(r[1] or "").encode() for r in rows])
    as_rows = [(r.doc_id, [tuple(x) for x in r.removed], bytes(r.kept)) for r in got]
    assert sorted(as_rows, key=repr) == sorted(((r[0], *w) for r, w in zip(rows, wanted)), key=repr)
    assert sum(len(w[0]) for w in wanted) > 20


def test_very_long_texts_are_cut_into_stretches(spark, monkeypatch):
    monkeypatch.setattr(long_repeats, "STRETCH", 700)
    texts = [words(1, 900), words(2, 300) + words(1, 900)[900:3000]]
    got = [(r.doc_id, [tuple(x) for x in r.removed]) for r in
           long_repeats.cut_long_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()]
    assert sorted(got) == [(i, w[0]) for i, w in enumerate(expected([t.encode() for t in texts]))]


def test_passages_that_differ_a_little_take_little_disk(spark):
    def stored() -> int:
        root = Path(checkpoint_root(spark).removeprefix("file:"))
        return sum(p.stat().st_size for p in root.rglob("*.parquet") if p.is_file())

    passage = words(1, 200)
    texts = [passage * 200] + [passage[:i] + "#" + passage[i + 1:] for i in range(0, len(passage), 50)]
    before = stored()
    got = long_repeats.cut_long_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, [tuple(x) for x in r.removed]) for r in got) == [(i, w[0]) for i, w in enumerate(expected([t.encode() for t in texts]))]
    assert 2 * (stored() - before) < sum(len(t.encode()) for t in texts)


def test_no_documents(spark):
    assert long_repeats.long_repeat_digests(spark.createDataFrame([], SCHEMA)).collect() == []
