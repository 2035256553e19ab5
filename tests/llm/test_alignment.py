"""Aligned tokens against the tokenizers' own libraries. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

from podiumcart.llm import alignment
from podiumcart.llm.pieces import model_path

TEXTS = [None, "", " ", "  two  blanks ", "one", "a▁b has no tokens", "tab\tand\r\nlines\n\n", "é ß 日本 🙂 naïve", "<|endoftext|> </s><s> <0x41>",
         "unbelievably misspelt wrods", "x" * 700, "12345 67,890.5 %%% ---", "the cat sat on the mat, the cat sat"]


def test_common_ends_equal_a_plain_merge():
    rng = random.Random(1)
    for size in [1, 2, 3, 8, 50, 400]:
        one, two = (sorted({*rng.sample(range(1, size), (size - 1) * k // 9), size}) for k in (7, 8))
        both = sorted(set(one) & set(two))
        assert alignment.common_ends(one, two) == ([one.index(x) + 1 for x in both], [two.index(x) + 1 for x in both])
    same = list(range(1, 100))
    assert alignment.common_ends(same, same) == (same, same)


def test_alignment_equals_the_libraries(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    byte_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    bytewise, pieces = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=model_path())
    bytewise.encode_special_tokens = True
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(1, TEXTS[9]), (None, TEXTS[3])]
    facts, links, counts = [], [], Counter()
    for _, text in rows:
        one = bytewise.encode(" " + text, add_special_tokens=False).ids if text and "▁" not in text else []
        two = pieces.encode(text) if one else []
        sizes = [len(bytewise.id_to_token(i)) for i in one], [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in two]
        owner = [[k for k, n in enumerate(s) for _ in range(n)] for s in sizes]
        assert len(owner[0]) == len(owner[1])
        pairs = sorted(set(zip(*owner)))
        groups, i, j = [], 0, 0
        for k in range(len(owner[0])):
            if k + 1 == len(owner[0]) or (owner[0][k] != owner[0][k + 1] and owner[1][k] != owner[1][k + 1]):
                to = owner[0][k] + 1, owner[1][k] + 1
                groups.append(",".join(map(str, one[i:to[0]])) + "|" + ",".join(map(str, two[j:to[1]])))
                i, j = to
        links.append([(one[a], two[b]) for a, b in pairs])
        counts.update(set(links[-1]))
        facts.append((len(one), len(two), len(groups), len(pairs), sha256(";".join(groups).encode()).hexdigest() if one else ""))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    wanted = [(r[0], *f[:4], sum(counts[x] == best[x[0]] for x in own), sum(counts[x] for x in own), f[4]) for r, f, own in zip(rows, facts, links)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, block string, pairs int").repartition(3)
    got = [tuple(r) for r in alignment.align_tokens(docs, byte_file, model_path()).collect()]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), model_path()).collect() == []
