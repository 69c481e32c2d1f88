"""Repair and trie of conversations against plain versions.  All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from veldcast.llm import ordering, prefixtrie, turnrepair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place string"
BLANK = " \t\n\x0b\x0c\r"


def turns_df(spark, conversations):
    """Turns of conversations given as lists of (turn, role, text); the extra columns clash with working columns."""
    rows = [(c, *turn, "extra", "extra") for c, turns in conversations.items() for turn in turns]
    return spark.createDataFrame(rows, SCHEMA)


def ids_df(spark, conversations):
    return spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.fixture
def small_tasks(spark):
    """Keeps small partitions apart, so that even short groups span several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def in_order(turns):
    return sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))


def shortest_repair(turns):
    """The least (cost, edits) and its result, by a search over all edits from the cheapest on."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.strip(BLANK)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, shape, out = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", shape):
            return faults, cost, edits, list(out)
        if (i, shape[-1:]) in done:
            continue
        done.add((i, shape[-1:]))
        steps = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            steps.append((3, "D", i + 1, None, ""))
            if faults[i] in ("", "truncated"):
                more = int(faults[i] == "truncated")
                steps += [(more, "K", i + 1, role, text)] + [(2 + more, "R", i + 1, to, text) for to in ("user", "assistant")]
        for more, edit, at, role, text in steps:
            if role is None:
                heapq.heappush(heap, (cost + more, edits + edit, at, shape, out))
            elif re.fullmatch("s?(ua)*u?", shape + (role[:1] or "-")):
                heapq.heappush(heap, (cost + more, edits + edit, at, shape + role[:1], (*out, (role, text))))


def test_repairs_equal_a_search_over_all_edits(spark):
    chance = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "Why?", "cut off", "", " \t", None, "So!\n", "Hello."]
    conversations = {
        c: [(chance.choice([None, n, n, n, n + 1]), chance.choice(roles), chance.choice(texts)) for n in range(chance.randrange(1, 9))] for c in range(150)
    }
    everyone = [*conversations, 900]
    got = {r["conv_id"]: r for r in turnrepair.repair_report(turns_df(spark, conversations), ids_df(spark, everyone)).collect()}
    assert len(got) == len(everyone)
    for c, turns in conversations.items():
        plain = [t[2:] for t in in_order(turns)]
        faults, cost, edits, result = shortest_repair(plain)
        numbers = {t for t, *_ in turns if t is not None}
        row = got[c]
        assert (row["cost"], row["audit"]) == (cost, edits)
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(plain))
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
    assert got[900].asDict() == {
        **dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0),
        **{"conv_id": 900, "audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()},
    }


def test_every_split_of_a_span_gives_the_same_cell():
    cells = [turnrepair.turn_cell(role, fault) for role, fault in zip("suau-aas", "-t-dt---")]
    whole = turnrepair.span_cell(cells)
    for split in range(1, len(cells)):
        assert turnrepair.joined(turnrepair.span_cell(cells[:split]), turnrepair.span_cell(cells[split:])) == whole


def test_a_long_conversation_is_repaired_across_tasks(spark, small_tasks):
    turns = [(n, ("user", "assistant")[n % 2], f"Line {n}.") for n in range(3000) if n != 1501]
    row = turnrepair.repair_report(turns_df(spark, {1: turns}), ids_df(spark, [1])).first()
    assert (row["gaps"], row["cost"], row["audit"]) == (1, 2, "K" * 1501 + "I" + "K" * 1498)


def test_repaired_turns(spark):
    faulty = turnrepair.with_faults(turns_df(spark, {7: [(0, "user", "Hi."), (1, "user", "Hello."), (2, "user", "Hi."), (3, "user", "Bye.")]}))
    lines = turnrepair.repaired(faulty, turnrepair.audits(faulty)).orderBy("line").collect()
    assert [tuple(r) for r in lines] == [(7, 1, "user", "Hi."), (7, 2, "assistant", ""), (7, 3, "user", "Hello."), (7, 4, "assistant", "Bye.")]


def plain_trie(conversations):
    nodes = {}
    for c in sorted(conversations):
        turns = [t[2:] for t in in_order(conversations[c])]
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append((c, len(turns)))
    found = {}
    for top, members in nodes.items():
        inside = [n for n in nodes if n[: len(top)] == top]
        children = {n[:-1] for n in nodes if n}
        ends = ",".join(str(c) for c, size in members if size == len(top))
        found[members[0][0], len(top)] = (
            nodes[top[:-1]][0][0] if top else None,
            len(members),
            sum(len(n) == len(top) + 1 for n in inside),
            sum(n not in children for n in inside),
            sum((len(nodes[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in inside if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


def trie_rows(spark, conversations):
    found = prefixtrie.prefix_trie(turns_df(spark, conversations), ids_df(spark, conversations)).collect()
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found}


def test_trie_equals_a_plain_one(spark):
    chance = random.Random(6)
    texts = ["one", "two words", "", None, "three more words"]
    conversations = {
        c: [(n, chance.choice(["user", "user", "", None]), chance.choice(texts)) for n in range(chance.randrange(7))] for c in range(120)
    }
    conversations[500] = [(None, "user", "one"), (None, "user", "one"), (0, "user", "one")]
    assert trie_rows(spark, conversations) == plain_trie(conversations)


def test_trie_of_one_long_conversation_and_its_copies(spark):
    turns = [(n, "user", f"turn {n}") for n in range(60)]
    conversations = {c: turns[: 60 - c] for c in range(3)}
    assert trie_rows(spark, conversations) == plain_trie(conversations)


@pytest.mark.parametrize("conversations", [{}, {3: [], 4: []}])
def test_without_turns(spark, conversations):
    assert trie_rows(spark, conversations) == plain_trie(conversations)
    report = turnrepair.repair_report(turns_df(spark, conversations), ids_df(spark, conversations))
    assert {r["conv_id"] for r in report.collect()} == set(conversations)


def test_running_sums_span_several_runs(spark):
    rows = spark.range(5000).selectExpr("id % 2 AS g", "floor(id / 2) AS at", "id AS v")
    found = ordering.running_sums(rows, ["g"], "at", ["v"])
    assert found.where("sum_v != at * (at + 1) + g * (at + 1)").count() == 0 and found.count() == 5000


def test_numbering_spans_several_tasks(spark, small_tasks):
    rows = spark.range(2000).selectExpr("1 AS g", "1999 - id AS at")
    found = ordering.numbered(ordering.in_order(rows, "g", ["at"]), "g")
    assert found.where("position != at + 1 OR group_rows != 2000").count() == 0
    assert found.selectExpr("count(distinct shiftright(place, 33))").first()[0] > 1
