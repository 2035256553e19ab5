"""Text operators against brute-force versions and the tokenizers' own libraries, with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podiumcart.llm import (language_model, mixing, near_copies, neighbours, pieces, quality, repeated_text, repetition,
                            token_counts, toxicity)
from podiumcart.llm.components import components

ODD = [None, "", " ", "\n\n", "one", "a b c \u000b d", "x" * 3000, "é ß 日本 🙂 ▁", "Same line here\nSame line here\n", "  a   b  "]


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeiou", k=rng.randint(2, 7))) + rng.choice(["", "", "", ".", "\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [made_up(i, 80) for i in range(12)]
    texts += [texts[-1], texts[-1] + " tail", texts[-2].upper()]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 9, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=pieces.model_path())
    texts = texts_of(docs)
    for r in pieces.encode_pieces(docs, pieces.model_path()).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_eos=True)
        assert r.decoded == library.decode(r.ids)


def test_long_runs_of_one_character_merge_as_in_the_library():
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=pieces.model_path())
    texts = [c * n + "a" for c in " a-" for n in (1, 15, 16, 17, 47, 600)]
    assert pieces.load_pieces(pieces.model_path()).encode(pa.array(texts)).to_pylist() == library.encode(texts, add_eos=True)


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, texts = token_counts.load_tokenizer(path), texts_of(docs)
    for r in token_counts.token_counts(docs, path).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)


def repetition_by_hand(text):
    """All columns from plain loops over words and lines."""
    own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
    chars = sum(map(len, own))
    again = [line for k, line in enumerate(lines) if line in lines[:k]]

    def repeated(n):
        often = Counter(tuple(own[k:k + n]) for k in range(len(own) - n + 1))
        return {i + k for i in range(len(own) - n + 1) if often[tuple(own[i:i + n])] > 1 for k in range(n)}

    failed = len(own) < 50 or 2 * len(repeated(3)) > len(own)
    covered = any(sum(len(own[i]) for i in repeated(n)) > most * chars for n, most in repetition.MAX_COVERED.items())
    covered |= sum(map(len, again)) > repetition.MAX_LINE_COVERED * chars
    return (len(own), chars, sum(c in "#*$%&|<>" for c in text or ""), len(again), len(repeated(3)), failed, not failed and not covered)


def test_repetition_equals_plain_loops(spark, docs):
    plain = made_up(40, 70)
    half = " ".join(plain.split()[:32])
    texts = {**texts_of(docs), 100: f"{plain} {half}", 101: f"{plain}\n{half}\nnew\n{half}", 102: plain + " #" * 60, 103: "one two " * 60}
    rows = repetition.repetition_rules(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) for r in rows}
    assert got == {i: repetition_by_hand(t) for i, t in texts.items()}


def test_coverage_alone_can_reject_a_text(spark):
    """A passage of 20 words stands twice in 92: under half of all words, but too many of the characters."""
    long = " ".join(f"repeatedword{i}" for i in range(20))
    text = f"{' '.join(f'a{i}' for i in range(26))} {long} {' '.join(f'b{i}' for i in range(26))} {long}"
    row = repetition.repetition_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert not row.base_failed and not row.kept


def test_symbols_matter_to_the_corpus_only(spark):
    docs = spark.createDataFrame([(1, made_up(1, 80)), (2, " ".join(f"w{i} #" for i in range(80)))], "doc_id long, text string")
    assert [r.kept for r in repetition.repetition_rules(docs).collect()] == [True, True]
    assert [r.doc_id for r in repetition.keep_varied(docs).collect()] == [1]


def test_corpus_with_any_extra_columns(spark):
    names = ["id", "of", "copy", "copies", "row", "col", "taken", "size", "component", "kept", "words", "start"]
    rows = [(i, made_up(i, 90), f"s{i % 2}", 9, *[f"{name}{i}" for name in names]) for i in range(12)]
    rows += [(20, None, None, None, *names), (21, "", "s1", 0, *names), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names))
    for some in (docs, docs.limit(0)):
        left = some
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, "").persist()
            assert left.columns == docs.columns
        assert all(r[4:] == rows[r.doc_id][4:] for r in left.collect())
        assert corpus_pipeline.STAGES[-1][1](spark, left, "").count() == left.count()
    assert {r.doc_id for r in corpus_pipeline.STAGES[0][1](spark, docs, "").collect()} == set(range(12))


def test_near_copies_equal_all_pairs(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + 5]) for k in range(len(own) - 4)} if len(own) > 4 else {tuple(own)} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group)


def test_corpus_drops_copies_from_four_fifths_on(spark):
    text = [f"w{i}" for i in range(100)]
    edited = [f"new{i}" if i in (30, 60) else word for i, word in enumerate(text)]  # 86 of 106 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(edited))], "doc_id long, text string")
    assert near_copies.keep_one_of_each(docs).count() == 2
    assert [r.doc_id for r in corpus_pipeline.without_copies(spark, docs, "").collect()] == [1]


def test_components_of_a_chain(spark):
    links = spark.range(1, 40).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(90, 80)], "a long, b long"))
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(80, 80), (90, 80)}


def test_repeated_passages_are_cut_once(spark):
    shared = made_up(99, 60)
    texts = {1: "First of all. " + shared, 2: "Second one here now. " + shared + ". And its end.", 3: made_up(5, 60), 4: None, 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_text.repeated_passages(docs)
    assert {r.doc_id for r in found.collect()} == {2}
    left = texts_of(repeated_text.cut_passages(docs, found))
    span = found.first()
    assert left == texts | {2: texts[2][:span.start] + texts[2][span.end:]}


def test_passages_within_sentences_are_found(spark):
    # Made-up words: the same 30 in a row lie inside one long sentence each, and 24 in a row are too few.
    def run(name, n):
        return " ".join(f"{name}{i}" for i in range(n))
    texts = {1: f"{run('a', 9)} {run('same', 30)} {run('b', 9)}", 2: f"{run('é', 7)}\n{run('Same', 30)}  {run('d', 5)}.",
             3: f"{run('e', 9)} {run('same', 24)} {run('f', 9)}", 4: " ".join(["again"] * 60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (texts[r.doc_id][r.start:r.end], r.words) for r in repeated_text.repeated_passages(docs).collect()}
    assert found == {2: (run("Same", 30), 30), 4: (" ".join(["again"] * 35), 35)}


def test_targets_and_flow():
    assert mixing.targets([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    members = {"a": ["a"], "b": ["b"], "ab": ["a", "b"]}
    assert mixing.route({"a": 10, "b": 5, "ab": 10}, members, {"a": 12, "b": 13}) == {"a": 10, "b": 5, "ab": 10}
    assert sum(mixing.route({"a": 10, "b": 5, "ab": 10}, members, {"a": 10, "b": 25}).values()) == 35


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_by_source(docs).collect()
    assert len(rows) == docs.count() and rows == mixing.mix_by_source(docs).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken <= 3 * r.size for r in own)


def test_corpus_mix_takes_rows_of_one_id_or_none_as_often_as_planned(spark):
    rows = [(1, "one two three", "a")] * 3 + [(None, "four five", "a"), (2, "six " * 40, "b"), (3, "seven " * 40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = Counter()
    for r in mixing.mix_by_source(docs).collect():
        planned[r.doc_id] += r.taken // r.size
    assert planned[1] > 3 and planned[None] > 0
    assert Counter(r.doc_id for r in corpus_pipeline.mixed(spark, docs, "").collect()) == +planned
    once = near_copies.keep_one_of_each(docs).collect()
    assert Counter(r.doc_id for r in once) == {1: 1, None: 1, 2: 1, 3: 1}


def test_language_model_base_equals_plain_counts(docs):
    texts = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(t)] + [None] for i, t in texts_of(docs).items()}
    counts = Counter(x for i, own in texts.items() if i % 2 == 0 for x in own)
    total, known = sum(counts.values()), len(counts)
    for r in language_model.language_model(docs, F.col("doc_id") % 2 == 0).collect():
        own = texts[r.doc_id]
        base = sum(np.log10((counts[x] + 0.5) / (total + 0.5 * (known + 1))) for x in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 2 == 1, len(own), sum(x in counts for x in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_language_model_learns_order_however_the_table_is_stored(spark):
    """Words follow each other in fixed pairs; counts alone can't tell which comes next."""
    rng = random.Random(7)
    pairs = [(made_up(i, 1).strip(), made_up(900 + i, 1).strip()) for i in range(60)]
    texts = [(i, " ".join(" ".join(rng.choice(pairs)) for _ in range(100))) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = []
    for parts in (1, 64):
        rows = language_model.language_model(docs.repartition(parts), F.col("doc_id") % 5 != 1).where("held_out")
        found.append(rows.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first())
    assert all(score > base + 0.5 for score, base in found)
    assert abs(found[0][0] - found[1][0]) < 0.02


def test_toxic_and_good_texts_are_told_apart(spark):
    rows = [(i, made_up(i, 60) + (" grobbel" if i % 2 else ""), i % 2) for i in range(200)]  # an invented insult
    rows += [(1000, None, None), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") < 150).join(docs, "doc_id")
    assert scored.where("held_out and toxic is not null").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9
    rows = [(i, made_up(i, 60) if i % 4 else "buy now " * 40, int(i % 4 > 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.text_quality(docs.drop("quality"), docs.select("doc_id", "quality"), F.col("doc_id") < 150).join(docs, "doc_id")
    assert scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_neighbours_reach_high_recall(spark):
    rows = np.random.default_rng(3).standard_normal((600, 8)).round(3)
    rows[10:30] = rows[0]
    data = [(i, row.tolist()) for i, row in enumerate(rows)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 600, 100):
        apart = np.sqrt(((rows - rows[q]) ** 2).sum(axis=1))
        nearest = [i for i in np.lexsort((np.arange(600), apart)) if i != q][:10]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(nearest))
    assert len(found) == 60 and hits >= 54
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == list(range(10, 20))


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repetition.repetition_rules(none).count() == near_copies.near_copies(none).count() == 0
    assert repeated_text.repeated_passages(none).count() == mixing.mix_by_source(none).count() == 0
    assert language_model.language_model(none, F.lit(True)).count() == pieces.encode_texts(none).count() == 0
