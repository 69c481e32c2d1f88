"""Mixing sources to target weights."""

import math

import pytest
from pyspark.sql import functions as F

from veldcast.llm import mixing


def documents_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, block string, size string")


def mixed_rows(spark, rows, **options):
    return mixing.mix(documents_df(spark, rows), mixing.weights_in_turn, **options).collect()


def shared_by_weight(sizes, weights, budget=1.5, most=2.0):
    """Gives every source its share; what lies above a limit is shared again among the rest."""
    given, open_, left = {}, dict(zip(sizes, weights)), budget * sum(sizes.values())
    while open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] > most * sizes[s]]
        if not full:
            return given | share
        for s in full:
            given[s] = most * sizes[s]
            left -= given[s]
            del open_[s]
    return given


def test_sources_meet_their_targets(spark):
    # texts and sources are made up for the test; None is a source and a text too
    sizes = {"a": 40, "b": 5, "c": 300, "d": 90}
    rows = [(i, s, "word " * (1 + i % 9), "x", "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(1000, None, "a b c", "x", "x"), (1001, None, None, "x", "x"), (1002, "e", "", "x", "x")]
    found = mixed_rows(spark, rows)
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    words = {s: sum(r["size"] for r in found if r["source"] == s) for s in ["a", "b", "c", "d", "e", None]}
    expected = shared_by_weight(words, [3, 1, 2, 3, 1, 2])
    for source, target in expected.items():
        of = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in of} == {words[source]}
        assert of[0]["target"] == pytest.approx(target)
        assert sum(d["words"] for r in of for d in r["draws"]) == pytest.approx(target, abs=0.51)
    assert all(sum(d["words"] for d in r["draws"]) <= 2 * r["size"] for r in found)
    # only the document where a quota ends is cut
    assert sum(any(d["words"] != r["size"] for d in r["draws"]) for r in found) <= len(expected)
    assert found == mixed_rows(spark, rows)


def test_shards_share_the_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 20)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    rows = [(i, "ab"[i % 3 == 0], "one two three four", "x", "x") for i in range(900)]
    found = mixed_rows(spark, rows)
    words = {}
    for r in found:
        for d in r["draws"]:
            words[d["shard"]] = words.get(d["shard"], 0) + d["words"]
    assert sum(words.values()) == 5400 and len(words) == 16
    assert max(words.values()) < 2 * min(words.values())


def test_quotas_are_dealt_exactly(spark):
    quotas = spark.createDataFrame([("a", 1000), ("b", 37), ("c", 0), ("d", 3)], "source_key string, slots long")
    dealt = mixing.dealt_quotas(quotas, 4).collect()
    per_shard = [sum(r["slots"] for r in dealt if r["shard"] == shard) for shard in range(16)]
    assert set(per_shard) == {65} or (sum(per_shard) == 1040 and max(per_shard) - min(per_shard) <= 1)
    for source, slots in (("a", 1000), ("b", 37), ("d", 3)):
        taken = sorted(s for r in dealt if r["source_key"] == source for s in range(r["first_slot"], r["first_slot"] + r["slots"]))
        assert taken == list(range(slots))


@pytest.mark.parametrize("total, marked, sample", [(30, 12, 9), (5, 5, 2), (8, 0, 3), (6, 4, 6)])
def test_draws_are_hypergeometric(spark, total, marked, sample):
    n = 20_000
    x = mixing.drawn(F.lit(total), F.lit(marked), F.lit(sample), (F.col("id") + 0.5) / n)
    found = {r["x"]: r["count"] / n for r in spark.range(n).select(x.alias("x")).groupBy("x").count().collect()}
    for value in range(sample + 1):
        exact = math.comb(marked, value) * math.comb(total - marked, sample - value) / math.comb(total, sample)
        assert found.get(value, 0) == pytest.approx(exact, abs=2 / n)


def test_no_documents(spark):
    assert mixed_rows(spark, []) == []
