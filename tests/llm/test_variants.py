"""Spelling variants against a comparison of all words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from podiumcart.llm import variants


def counted(rows) -> dict[str, int]:
    out = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            out[run[:mark % len(run)] + run[mark % len(run) + 1:] if mark % 199 == 0 else run] += 1
    return {word: n for word, n in out.items() if len(word) >= 6 and n >= 5}


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdeßéÉ", k=rng.randint(6, 9))) for _ in range(25)] + ["q" * 3000]
    pool = []
    for word in base:
        pool += [word] * 60
        for _ in range(6):
            at, new = rng.randrange(len(word)), rng.choice("abcdeé")
            changed = rng.choice([word[:at] + word[at + 1:], word[:at] + new + word[at + 1:], word[:at] + new + word[at:]])
            pool += [changed] * rng.choice([4, 5, 12, 13, 60])
    rng.shuffle(pool)
    rows = [(i if i % 9 else None, " ".join(pool[i::40])) for i in range(40)] + [(41, None), (42, ""), (43, "1 2 日本")]
    rows.append(rows[1])
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, word string, n int")
    words = counted(rows)
    partners = {a: [b for b in words if near(a, b)] for a in words}
    forms = {}
    for a, found in partners.items():
        best = min(found, key=lambda b: (-words[b], b), default=None)
        forms[a] = best if best and words[best] >= 5 * words[a] else None

    def root(a):
        return root(forms[a]) if forms[a] else a

    wanted = {(a, forms[a], root(a), n, len(partners[a]), words.get(forms[a])) for a, n in words.items()}
    assert any(f for f in forms.values())
    assert {tuple(r) for r in variants.spelling_variants(docs).collect()} == wanted
    # Small subtrees and searches that go down to the leaves find the same.
    monkeypatch.setattr(variants, "MAX_SUBTREE", 8)
    assert {tuple(r) for r in variants.spelling_variants(docs).collect()} == wanted


def test_search_goes_down_to_the_leaves(monkeypatch):
    import numpy as np
    import pyarrow as pa
    monkeypatch.setattr(variants, "FEW", 0)
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("abcdefgh", k=6)) for _ in range(800)})
    vector = variants.vectors(pa.array(words))
    order = np.lexsort(vector.T[::-1])
    found = {(words[a], words[order[b]]) for one, two in variants.search(vector[order], vector) for a, b in zip(one, two)}
    pairs = {(a, b) for a in words for b in words if near(a, b)}
    assert pairs and pairs <= found


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")).collect() == []
    assert variants.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
