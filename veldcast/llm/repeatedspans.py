"""Removal of long byte strings that an earlier document has already.

The repeats are found as in suffix-array construction by prefix doubling:
positions are sorted by the rank of what follows them, ranks of longer
strings come from pairs of ranks of shorter ones at growing offsets, and a
position leaves as soon as it is unique.  Two things keep this in proportion
to the text: ranks are hashes, so short strings are ranked where they lie,
and only sampled positions are sorted.  A sample has the smallest hash of 16
bytes in some window of 50, so any two equal strings of 50 bytes have their
sample at the same place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veldcast.functions.sizing import bounded_broadcast
from veldcast.llm import corpus
from veldcast.session import checkpoint_root

THRESHOLD = 50
SAMPLE = 16
#: Bytes on either side of a sample that a string of THRESHOLD bytes around it can reach.
REACH = THRESHOLD - SAMPLE
#: Of two equal strings around a sample, one side has at least this many of their other bytes.
HALF = REACH // 2
BYTE_RANKS = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)
#: Text bytes that are ranked at once.
BLOCK_BYTES = 500_000
MARGIN = 2 * THRESHOLD


def paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of a string from the ranks of two strings that cover it."""
    x = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def sliding(values: np.ndarray, width: int, smaller: np.ufunc) -> np.ndarray:
    """The least (or greatest) of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values, span = smaller(values[:-span], values[span:]), span * 2
    rest = width - span
    return smaller(values[: len(values) - rest], values[rest:]) if rest else values


def ranks_around(ranks: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Ranks of the strings from ``first`` to ``last`` (32 to 96 bytes), from the ranks of 32 bytes."""
    middle = first + (last - first - 32) // 2
    return paired(ranks[first], paired(ranks[middle], ranks[last - 32]))


def sampled_positions(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For each sample of the texts: text number, place, and the ranks described in ``samples_of``."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    if len(raw) < THRESHOLD:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    samples = BYTE_RANKS[raw]
    for length in (1, 2, 4, 8):
        samples = paired(samples[:-length], samples[length:])
    doubled = paired(samples[:-SAMPLE], samples[SAMPLE:])
    edge = np.zeros(REACH, np.uint64)
    least = np.concatenate([edge, sliding(samples, REACH + 1, np.minimum), edge])
    places = np.flatnonzero(samples == sliding(least, REACH + 1, np.maximum))
    ends = np.cumsum([len(t) for t in texts])
    text = np.searchsorted(ends, places, side="right")
    begins = ends - np.array([len(t) for t in texts])
    whole = (places + SAMPLE <= ends[text]) & (ends[text] - begins[text] >= THRESHOLD)
    places, text = places[whole], text[whole]
    first, last = np.maximum(places - REACH, begins[text]), np.minimum(places + THRESHOLD, ends[text])
    # where a text ends is part of what surrounds the sample
    around = paired(ranks_around(doubled, first, last), ((last - first) * 128 + places - first).astype(np.uint64))
    # a side that the text cuts short can't be shared; its rank is the surroundings' own
    before, after = around.copy(), around.copy()
    has_before, has_after = places - HALF >= begins[text], places + SAMPLE + HALF <= ends[text]
    before[has_before] = ranks_around(doubled, places[has_before] - HALF, places[has_before] + SAMPLE)
    after[has_after] = ranks_around(doubled, places[has_after], places[has_after] + SAMPLE + HALF)
    half = np.uint64(32)
    sides = before >> half << half | after >> half
    return text, places - begins[text], *(ranks.view(np.int64) for ranks in (samples[places], sides, around))


def blocks(texts: list[bytes]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """The texts in blocks of about BLOCK_BYTES: text number, start, margin before it and bytes of each part.

    Longer texts are cut into parts, with margins in which the surroundings
    of every sample between them lie.
    """
    block, size = [], 0
    for number, raw in enumerate(texts):
        for start in range(0, len(raw), BLOCK_BYTES):
            margin = min(start, MARGIN)
            part = raw[start - margin : start + BLOCK_BYTES + MARGIN]
            if block and size + len(part) > BLOCK_BYTES:
                yield block
                block, size = [], 0
            block.append((number, start, margin, part))
            size += len(part)
    if block:
        yield block


def samples_of(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``place`` of the samples of all texts, and ranks of growing strings.

    ``sample`` ranks the sample itself (with half a hash: different samples
    that share it stay longer, but never count as equal), the upper and lower half of ``sides``
    the sample with the 17 bytes before and after it, and ``around`` all that
    a string of 50 bytes over the sample can reach.
    """

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in blocks([t.encode() for t in batch["text"]]):
                number, start, margin, parts = zip(*block)
                part, place, rank, sides, around = sampled_positions(list(parts))
                place = place - np.array(margin)[part]
                own = (place >= 0) & (place < BLOCK_BYTES)  # those in the margins belong to the neighbours
                part = part[own]
                found = {"doc_id": ids[np.array(number)[part]], "place": (place[own] + np.array(start)[part]).astype(np.int32)}
                ranks = {"sample": (rank >> 32).astype(np.int32), "sides": sides, "around": around}
                yield pd.DataFrame(found | {name: values[own] for name, values in ranks.items()})

    return texts.mapInPandas(sample, "doc_id long, place int, sample int, sides long, around long")


def surroundings_of(texts: DataFrame, samples: DataFrame) -> DataFrame:
    """``doc_id``, ``place``, ``sample``, and the bytes ``raw`` from ``begin`` in which shared strings can lie.

    These reach further on the sides that other surroundings of the sample
    share (``before``, ``after``).
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raws = []
            for text, begins, ends in zip(batch.pop("text"), batch["begin"], batch.pop("end")):
                raw = text.encode()
                raws.append([raw[begin:end] for begin, end in zip(begins.tolist(), ends.tolist())])
            batch["raw"] = raws
            yield batch.explode(["place", "sample", "begin", "raw"])

    begin = F.greatest(F.col("place") - F.when(F.col("before"), REACH).otherwise(HALF), F.lit(0))
    end = F.col("place") + F.when(F.col("after"), THRESHOLD).otherwise(SAMPLE + HALF)
    # grouped per document, whose text is one row anyway
    wanted = samples.groupBy("doc_id").agg(F.collect_list(F.struct("place", "sample", begin.alias("begin"), end.alias("end"))).alias("wanted"))
    both = texts.join(wanted, "doc_id").select("doc_id", "text", "wanted.place", "wanted.sample", "wanted.begin", "wanted.end")
    return both.mapInPandas(cut, "doc_id long, place int, sample int, begin int, raw binary")


def repeated_places(texts: DataFrame) -> DataFrame:
    """Per sample in repeated text: ``doc_id``, ``place`` and ``repeats``.

    Bit i of ``repeats`` says that the string of 50 bytes that starts
    34 - i bytes before the sample also starts in a smaller ``doc_id``; it
    is -1 if all strings around the sample do.

    Samples leave as soon as they are unique: first those whose own 16 bytes
    are, then those that share neither the 17 bytes before nor the 17 after
    with other surroundings.  Equal strings of 50 bytes share one of both.
    """

    def differ(*rank: Column) -> Column:
        same = Window.partitionBy("sample", *rank)
        return F.min("around").over(same) != F.max("around").over(same)

    ranked = (
        samples_of(texts)
        .withColumn("all_repeated", F.min("doc_id").over(Window.partitionBy("sample", "around")) < F.col("doc_id"))
        .withColumn("differ", differ())
        .filter("differ OR all_repeated")
        .withColumn("before", differ(F.shiftright("sides", 32)))
        .withColumn("after", differ(F.shiftleft("sides", 32)))
        .filter("before OR after OR all_repeated")
        .select("doc_id", "place", "sample", "all_repeated", "before", "after")
        .checkpoint()
    )
    # what is left: one document for each of the different surroundings of a sample
    surroundings = surroundings_of(texts, ranked.filter("NOT all_repeated")).repartition("sample")
    offsets = F.sequence(F.lit(0), F.length("raw") - THRESHOLD)
    strings = surroundings.select("doc_id", "place", "sample", "begin", "raw", F.explode(offsets).alias("offset")).select(
        "doc_id",
        "place",
        "sample",
        (F.col("begin") + F.col("offset") - F.col("place") + REACH).alias("bit"),
        F.xxhash64(F.substring("raw", F.col("offset") + 1, F.lit(THRESHOLD))).alias("string"),
    )
    earlier = F.min("doc_id").over(Window.partitionBy("sample", "bit", "string")) < F.col("doc_id")
    partly = (
        strings.withColumn("earlier", earlier)
        .filter("earlier")
        .groupBy("sample", "doc_id", "place")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("repeats"))
    )
    wholly = ranked.filter("all_repeated").select("doc_id", "place", F.lit(-1).cast("long").alias("repeats"))
    return wholly.unionByName(partly.select("doc_id", "place", "repeats"))


def removed_bytes(size: int, places: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Which bytes of a text are covered by repeated strings."""
    change = np.zeros(size + 1, np.int64)
    wholly = places[repeats == -1]
    np.add.at(change, np.maximum(wholly - REACH, 0), 1)
    np.add.at(change, np.minimum(wholly + THRESHOLD, size), -1)
    for bit in range(REACH + 1):
        starts = places[(repeats != -1) & (repeats >> bit & 1 == 1)] - REACH + bit
        np.add.at(change, starts, 1)
        np.add.at(change, starts + THRESHOLD, -1)
    return np.cumsum(change[:-1]) > 0


def later_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of the texts that can go as a whole: a smaller ``doc_id`` has the same text of 50 bytes or more."""
    digests = texts.filter(F.octet_length("text") >= THRESHOLD).select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return digests.join(first, "digest").filter("doc_id > first").select("doc_id", "digest").distinct().checkpoint()


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that repeat smaller documents.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``
    (the remaining bytes).  A byte goes if any string of 50 bytes over it
    also starts in a document with a smaller ``doc_id``, judged on the input
    texts.  A null text is empty.  Rows of equal ``doc_id`` count as one
    document; rows without one are returned whole; other columns are
    ignored.
    """
    checkpoint_root(docs.sparkSession)
    texts = corpus.texts(docs)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, places, repeats in zip(batch["doc_id"], batch["text"], batch["place"], batch["repeats"]):
                raw = text.encode()
                if places is None:
                    rows.append((doc_id, len(raw), 0, 0, raw))
                    continue
                gone = removed_bytes(len(raw), places.astype(np.int64), repeats)
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    named = texts.filter("doc_id IS NOT NULL").withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = bounded_broadcast(later_copies(texts.filter("doc_id IS NOT NULL")))
    size = F.octet_length("text").cast("long")
    emptied = named.join(copies, ["doc_id", "digest"], "left_semi").select(
        "doc_id", size.alias("n_bytes"), size.alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept")
    )
    # what equal texts repeat, the first of them repeats too
    named = named.join(copies, ["doc_id", "digest"], "left_anti").select("doc_id", "text")  # its shuffle by doc_id serves both joins
    found = repeated_places(named).groupBy("doc_id").agg(F.collect_list(F.struct("place", "repeats")).alias("found"))
    marked = named.join(found, "doc_id", "left").select("doc_id", "text", "found.place", "found.repeats")
    marked = marked.unionByName(texts.filter("doc_id IS NULL"), allowMissingColumns=True)
    return marked.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").unionByName(emptied)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each row of ``documents``, and a digest of what is kept."""
    kept = drop_repeats(corpus.documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
