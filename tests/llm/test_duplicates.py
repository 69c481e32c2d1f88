"""Exact copies, near copies and repeated passages against brute force."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from veldcast.llm import exactdups, nearedits, repeatedspans


def test_exact_duplicates(corpus_of):
    texts = ["One text", "ONE TEXT", None, "", "Élan", "élan", "one text", "other"]
    rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exactdups.exact_duplicates(corpus_of(texts)).collect()}
    assert rows[0] == rows[1] == (6, 3, False) and rows[6] == (6, 3, True)
    assert rows[2] == (3, 2, False) and rows[4] == (4, 1, True) and rows[5] == (5, 1, True)
    assert exactdups.exact_duplicates(corpus_of(texts).limit(0)).count() == 0


def test_near_duplicates(corpus_of):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(900)]
    base = rng.choices(words, k=200)
    edited = [[*base[:i], "new", *base[i + 1 :]] for i in (20, 90, 150)]
    moved = base[100:] + base[:100]
    other = rng.choices(words, k=200)
    texts = [" ".join(t) for t in (base, *edited, moved, other, base)] + [None, "", "short", "short"]
    rows = {r.doc_id: r.class_id for r in nearedits.near_duplicates(corpus_of(texts)).collect()}
    assert [rows[i] for i in range(7)] == [0, 0, 0, 0, 4, 5, 0]  # moved halves are no edit
    assert [rows[i] for i in range(7, 11)] == [7, 8, 9, 9]


def test_only_texts_that_may_be_linked_are_cut_into_shingles(monkeypatch):
    cut = []
    shingles = nearedits.labelled_shingles
    monkeypatch.setattr(nearedits, "labelled_shingles", lambda text: cut.append(text) or shingles(text))
    group = pd.DataFrame({"doc_id": [1, 2, 3], "label": [1, 2, 1], "nth": 1, "own": 0, "low": 0, "high": 0})
    group["text"] = ["a b c d e f", "a b c d e f g", "b c d e f"]
    group["sketches"] = [[5, 8], [5, 8], [6, 8]]  # 1 and 2 met in an earlier bucket, 1 and 3 are connected
    links = nearedits.compared(group)
    assert sorted(cut) == ["a b c d e f g", "b c d e f"] and len(links) == 0


def test_only_texts_that_may_share_enough_are_aligned(monkeypatch):
    aligned = []
    similarity = nearedits.aligned_similarity
    monkeypatch.setattr(nearedits, "aligned_similarity", lambda a, b: aligned.append((len(a), len(b))) or similarity(a, b))
    words = [f"w{i}" for i in range(60)]
    texts = [words, [*words[:59], "end"], [*words[:30], *(f"v{i}" for i in range(30))]]
    group = pd.DataFrame({"doc_id": [1, 2, 3], "label": [1, 2, 3], "nth": 0, "own": 0, "low": 0, "high": 0, "text": [" ".join(t) for t in texts]})
    group["sketches"] = [[5, 8], [5, 8], [5, 8]]
    assert [tuple(link) for link in nearedits.compared(group)] == [(1, 2)] and aligned == [(56, 56)]


def test_many_small_groups_share_a_bundle(spark, corpus_of):
    rows = spark.range(60).selectExpr("id AS doc_id", "id % 7 AS a", "id % 2 AS b")
    started = spark.sparkContext.accumulator(0)

    def first_to_all(group):
        assert len(set(group["a"])) == len(set(group["b"])) == 1
        started.add(1)
        return [(i, min(group["doc_id"])) for i in group["doc_id"]]

    found = nearedits.each_group(rows, corpus_of(["text"] * 60).select("doc_id", "text"), ["a", "b"], first_to_all)
    assert found.rdd.map(tuple).collectAsMap() == {i: i % 14 for i in range(60)} and started.value == 14
    assert nearedits.each_group(rows, corpus_of(["text"] * 60).select("doc_id", "text"), ["a", "b"], lambda group: []).count() == 0


def common_subsequence(a, b):
    """Length of the longest common subsequence, by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        diagonal = 0
        for j, y in enumerate(b):
            diagonal, row[j + 1] = row[j + 1], diagonal + 1 if x == y else max(row[j], row[j + 1])
    return row[-1]


def classes_by_brute_force(texts):
    """The smallest number in each text's class, from all pairs of texts."""
    shingles = []
    for text in texts:
        words = text.split()
        shingles.append([tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))])
    classes = list(range(len(texts)))
    for b, theirs in enumerate(shingles):
        for a, ours in enumerate(shingles[:b]):
            if classes[a] != classes[b] and 5 * len(set(ours) & set(theirs)) >= 4 * min(len(ours), len(theirs)):
                shared = common_subsequence(ours, theirs)
                if 10 * shared >= 8 * (len(ours) + len(theirs) - shared):
                    low, high = sorted((classes[a], classes[b]))
                    classes = [low if c == high else c for c in classes]
    return classes


@pytest.mark.parametrize("block", [nearedits.BLOCK, 20])
def test_near_duplicates_of_one_template_equal_brute_force(corpus_of, monkeypatch, block):
    monkeypatch.setattr(nearedits, "BLOCK", block)
    rng = random.Random(7)
    template = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(260):
        words = template.copy()
        # few edits: one large class around any text; more: texts near some others, but not near the first
        for at in rng.sample(range(120), 0 if i % 50 == 1 else 1 if i % 3 else 2 + i % 2):
            words[at] = f"new{i}"
        texts.append(" ".join(words))
    texts += [" ".join([*template[:70], *(f"end{i}-{j // 2}" for j in range(50))]) for i in range(40)]  # share over half of it
    classes = classes_by_brute_force(texts)
    rows = {r.doc_id: r.class_id for r in nearedits.near_duplicates(corpus_of(texts)).collect()}
    assert 40 < len(set(classes)) < 250
    assert rows == dict(enumerate(classes))


def test_removed_repeats_equal_brute_force(corpus_of):
    rng = random.Random(1)
    base = ["".join(rng.choices(["a", "bé", "the ", "xyz ", "\n"], k=rng.randint(5, 90))) for _ in range(12)]
    texts = ["".join(rng.choice(base)[rng.randint(0, 9) :] for _ in range(rng.randint(0, 5))) for _ in range(120)]
    texts += [None, "", "a" * 300, "a" * 120, "a" * 49, "a" * 50]
    long = "".join(rng.choices("abcdef \n", k=600_000))  # is ranked in several parts
    texts += [long, "moved by a few bytes " + long[250_000:] + long[:70]]
    texts += [texts[3], texts[3], "a" * 50, "a" * 49]  # whole copies
    rows = {r.doc_id: r for r in repeatedspans.drop_repeats(corpus_of(texts)).collect()}
    first: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        assert bytes(rows[i].kept) == bytes(b for b, g in zip(raw, gone) if not g)
        assert rows[i].n_removed == sum(gone)
        assert rows[i].n_spans == sum(g and (at == 0 or not gone[at - 1]) for at, g in enumerate(gone))


def test_repeats_of_empty_tables_and_rows_without_id(spark, corpus_of):
    docs = corpus_of(["some passage of more than fifty bytes, which stands in two rows"] * 2)
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    rows = repeatedspans.drop_repeats(docs.union(nameless)).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in rows) == [(False, 0), (False, 63), (True, 0), (True, 0)]
    assert repeatedspans.drop_repeats(docs.limit(0)).count() == 0
