"""Near-duplicates that differ by edits, found with order MinHash.

Each text is a sequence of five-word shingles, labelled with how often the
same shingle occurred before.  A sketch takes the labelled shingles with the
smallest hashes and joins them in text order, so that two texts agree on it
only if they share the shingles and their order.  Texts that share a sketch are
compared by an alignment within a band, first with one centre, then with each
other where those links leave them apart.  Links form classes.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veldcast.llm import corpus
from veldcast.llm.components import connected
from veldcast.session import checkpoint_root

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches of each text and the shingles in each.  At similarity 0.8 all sketches miss a pair once in ten million at most;
#: texts that share only a passage seldom have all sampled shingles in it.
SKETCHES, SAMPLED = 32, 3
#: Odd factors that put shingles in a different order for each sketch.
SEEDS = np.random.default_rng(20).integers(1, 2**63, SKETCHES, dtype=np.uint64) | np.uint64(1)
#: Hashes in memory while a text is sketched.
HASHES_AT_ONCE = 2**20
#: Texts that meet in one piece of work come from at most two blocks of about this size.
BLOCK = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two arrays of unsigned numbers, element by element."""
    x = (a ^ (a >> np.uint64(31))) * MIX + b
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def labelled_shingles(text: str) -> np.ndarray:
    """Hashes of the text's shingles in order; a repeated shingle gets a hash for each occurrence.

    A text of fewer words than a shingle is one shingle, one without words has none.
    """
    words = np.array([zlib.crc32(w) for w in WORD.findall(text.encode())], np.uint64)
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    shingles = np.full(count, size, np.uint64)
    for i in range(size):
        shingles = _mixed(shingles, words[i : i + count])
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    earlier = np.empty(count, np.uint64)
    earlier[order] = np.arange(count) - np.repeat(starts, np.diff(np.r_[starts, count]))
    return _mixed(shingles, earlier)


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """One number per sketch, from its smallest labelled shingles in text order."""
    places = np.tile(np.arange(min(len(shingles), SAMPLED)), (SKETCHES, 1))
    if len(shingles) > SAMPLED:
        at_once = max(HASHES_AT_ONCE // len(shingles), 1)
        for first in range(0, SKETCHES, at_once):
            some = slice(first, first + at_once)
            places[some] = np.argpartition(SEEDS[some, None] * shingles, SAMPLED - 1, axis=1)[:, :SAMPLED]
    keys = SEEDS
    for sampled in shingles[np.sort(places, axis=1)].T:
        keys = _mixed(keys, sampled)
    return keys.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that two texts share in the same order, as a share of all; 0.0 if that is under ``least``.

    Labelled shingles occur once in a text, so the longest common
    subsequence is the longest rising run of matched places.  Matches
    further off the diagonal than the shingles that may be unmatched at
    ``least`` can't be part of a sufficient alignment.
    """
    needed = least / (1 + least) * (len(a) + len(b))
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = len(a) + len(b) - 2 * needed
    near = np.abs(at - to) <= band
    to = to[near][np.argsort(at[near])]
    if not len(to) or len(to) < needed - 1e-9:
        return 0.0
    shared = len(to)
    if (to[1:] < to[:-1]).any():
        tails: list[int] = []
        for place in to.tolist():
            tails[(i := bisect_left(tails, place)) : i + 1] = [place]
        shared = len(tails)
    similarity = shared / (len(a) + len(b) - shared)
    return similarity if similarity >= least - 1e-12 else 0.0


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the text's words and its sketches; no sketches without words."""

    def sketches_of(text: str) -> np.ndarray | list:
        shingles = labelled_shingles(text)
        return order_sketches(shingles) if len(shingles) else []

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "words_digest": [hashlib.sha256(b" ".join(WORD.findall(t.encode()))).digest() for t in batch["text"]],
                    "sketches": [sketches_of(t) for t in batch["text"]],
                }
            )

    return corpus.texts(docs).mapInPandas(sketch, "doc_id long, words_digest binary, sketches array<long>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """Documents that share a sketch: ``doc_id``, ``bucket``, ``nth``, ``size`` and ``centre``.

    A bucket holds the ``size`` documents of one value of the ``nth`` sketch;
    its centre is the smallest of them.
    """
    buckets = texts.select("doc_id", F.posexplode("sketches").alias("nth", "bucket"))
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    found = [F.min("nth").alias("nth"), F.count("*").alias("size"), F.min("doc_id").alias("centre")]
    shared = buckets.groupBy("bucket").agg(*found, *members).filter("size > 1")
    # of buckets with the same members, the first is enough
    first = shared.groupBy("size", "centre", "members_0", "members_1").agg(F.min(F.struct("nth", "bucket")).alias("first"))
    return buckets.drop("nth").join(first.select("first.*", "size", "centre"), "bucket").checkpoint()


def each_group(rows: DataFrame, texts: DataFrame, keys: list[str], work: Callable[[Mapping], list[tuple[int, int]]]) -> DataFrame:
    """The links that ``work`` finds in all groups of equal ``keys`` (numbers, never null), each row with its text.

    ``work`` gets a group's columns as arrays.  Most groups hold a few texts,
    and a task takes longer to start one than to compare them.  So groups are
    dealt to bundles of about ``BLOCK`` rows, which are started instead.
    ``rows`` should be stored, since they are counted first.
    """

    def worked(bundle: pd.DataFrame) -> pd.DataFrame:
        of = bundle[keys].to_numpy()
        order = np.lexsort(of.T)
        of = of[order]
        columns = {name: bundle[name].to_numpy()[order] for name in bundle.columns}
        starts = [0, *(np.flatnonzero((of[1:] != of[:-1]).any(axis=1)) + 1).tolist(), len(of)]
        groups = ({name: values[a:b] for name, values in columns.items()} for a, b in zip(starts, starts[1:]))
        return pd.DataFrame([link for group in groups for link in work(group)], columns=["doc_id", "linked"])

    bundle = F.pmod(F.xxhash64(*keys), F.lit(1 + rows.count() // BLOCK))
    met = rows.withColumn("bundle", bundle).join(texts, "doc_id")
    return met.groupBy("bundle").applyInPandas(worked, "doc_id long, linked long")


def near_centre(group: Mapping) -> list[tuple[int, int]]:
    """Links from the documents of a group to its centre."""
    ids, texts, middle = group["doc_id"], group["text"], group["centre"][0]
    centre = labelled_shingles(texts[np.flatnonzero(ids == middle)[0]])
    return [(ids[i], middle) for i in np.flatnonzero(ids != middle) if aligned_similarity(centre, labelled_shingles(texts[i]))]


def links_to_centres(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """Links of each document to the smallest centre of its buckets: ``doc_id`` and ``linked``.

    The documents of one centre are dealt to blocks, each with a copy of the centre.
    """
    spokes = shared.groupBy("doc_id").agg(F.min("centre").alias("centre")).filter("doc_id != centre")
    blocks = spokes.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = spokes.join(blocks, "centre").select("doc_id", "centre", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
    centres = blocks.select(F.col("centre").alias("doc_id"), "centre", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    # a block without documents gives no links
    return each_group(dealt.union(centres).checkpoint(), texts, ["centre", "block"], near_centre)


def meetings(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Where documents meet that share a sketch and may be in different classes yet.

    Returns ``doc_id``, ``label``, ``bucket``, ``nth``, ``own``, ``low`` and
    ``high``.  Equal labels say that ``links`` connect two documents, so a
    bucket of one label is settled.  In the others, the
    documents of the commonest label needn't meet each other.  Members are
    dealt to blocks: first those of all other labels, then those of the
    commonest.  Each of the former blocks (``low``) meets every block
    (``high``) once, so that a large bucket is spread over many tasks.
    """
    onward = links.select(F.col("doc_id").alias("linked"), F.col("linked").alias("onward"))
    labels = links.join(onward, "linked", "left").select("doc_id", F.coalesce("onward", "linked").alias("label"))
    labelled = shared.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    counts = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    open_buckets = counts.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("common"), F.sum("n").alias("size")).filter("common.n < size")
    small = F.col("size") <= BLOCK
    blocks = open_buckets.select(
        "bucket",
        F.col("common.label").alias("common"),
        F.when(small, 1).otherwise(F.ceil((F.col("size") - F.col("common.n")) / BLOCK)).alias("others"),
        F.when(small, 0).otherwise(F.ceil(F.col("common.n") / BLOCK)).alias("commons"),
    )
    dealt, apart = F.xxhash64("doc_id"), (F.col("label") == F.col("common")) & (F.col("commons") > 0)
    own = F.when(apart, F.col("others") + F.pmod(dealt, F.greatest("commons", F.lit(1)))).otherwise(F.pmod(dealt, "others"))
    last = F.when(apart, F.col("others")).otherwise(F.col("others") + F.col("commons")) - 1
    placed = labelled.drop("size").join(blocks, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return placed.select("doc_id", "label", "bucket", "nth", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def shared_at_most(marks: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """No fewer than the shingles that a text shares with each of the others, from 16 bits of every shingle."""
    own = np.zeros(2**16, bool)
    own[marks] = True
    found = np.r_[0, np.cumsum(own[np.concatenate(others)])]
    return np.diff(found[np.cumsum([0, *map(len, others)])])


def compared(group: Mapping) -> list[tuple[int, int]]:
    """Links that join documents of one meeting.

    A pair is compared only in the bucket of the first sketch that it shares,
    texts of one block only where that block meets itself, and texts that
    are connected already not at all.  Only texts of such pairs are cut into
    shingles, and only those that may share enough of them are aligned.
    """
    order = np.argsort(group["doc_id"])
    ids, own, label, texts = (np.asarray(group[name])[order] for name in ("doc_id", "own", "label", "text"))
    low, high, nth = (np.asarray(group[name])[0] for name in ("low", "high", "nth"))
    links: list[tuple[int, int]] = []
    if (label == label[0]).all():
        return links
    shingles: list[np.ndarray | None] = [None] * len(ids)
    marks, sizes = shingles.copy(), np.zeros(len(ids))
    earlier = np.array(list(group["sketches"]))[order, :nth]
    for a in range(len(ids) - 1):
        rest = slice(a + 1, None)
        due = (label[rest] != label[a]) & ~(earlier[rest] == earlier[a]).any(axis=1) & ((low == high) | (own[rest] != own[a]))
        others = np.flatnonzero(due) + a + 1
        if not len(others):
            continue
        for i in [a, *others.tolist()]:
            if shingles[i] is None:
                shingles[i] = labelled_shingles(texts[i])
                marks[i], sizes[i] = (shingles[i] >> np.uint64(48)).astype(np.uint16), len(shingles[i])
        needed = SIMILARITY / (1 + SIMILARITY) * (sizes[a] + sizes[others]) - 1e-9
        alike = np.minimum(shared_at_most(marks[a], [marks[b] for b in others]), sizes[a]) >= needed
        for b in others[alike].tolist():
            if label[a] != label[b] and aligned_similarity(shingles[a], shingles[b]):
                links.append((ids[a], ids[b]))
                label[label == label[b]] = label[a]
    return links


def confirmed_links(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect the same documents as all links between ``texts`` do: ``doc_id`` and ``linked``.

    Every pair that shares a sketch is compared, unless other links connect it.
    """
    shared, whole = shared_buckets(texts), corpus.texts(docs)
    near = links_to_centres(whole, shared).checkpoint()
    sketches = whole.join(texts.select("doc_id", "sketches"), "doc_id")
    return near.union(each_group(meetings(shared, near).checkpoint(), sketches, ["bucket", "low", "high"], compared))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of every document: ``doc_id`` and ``class_id``.

    Classes are connected by links of similarity 0.8 or more between texts;
    ``class_id`` is the smallest ``doc_id`` of a class.  Texts with the same
    words are one text.  Documents without words (null included) are classes
    of their own.  ``doc_id`` must be a whole number; rows without one are
    left out; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    found = sketched(docs).checkpoint()
    worded = F.size("sketches") > 0
    first = found.filter(worded).groupBy("words_digest").agg(F.min("doc_id").alias("text_id"))
    texts = found.join(first.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    classes = connected(confirmed_links(docs, texts).toDF("a", "b"))
    own = found.join(first, "words_digest", "left").select(
        "doc_id", F.when(worded, F.col("text_id")).otherwise(F.col("doc_id")).alias("text_id")
    )
    return own.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "doc_id", F.coalesce("component", "text_id").alias("class_id")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_duplicates(corpus.documents(spark, data_dir))
