"""The trie of conversations that start alike, with totals over every subtree.

Conversations that share their first turns need those turns stored and
computed only once.  Each distinct beginning of ``depth`` turns is a node, held
under its smallest conversation and its depth; the root has no turn.

Totals over subtrees come from a centroid decomposition of the forest of
parent edges.  In each component the deepest node that holds at least half of
its weight is the centroid.  What lies in and under it is added up, added to
all nodes on the path from there to the component's top, and the centroid is
taken out: its children and the rest become components of at most half the
weight.  So the number of steps grows with the logarithm of the trie, however
deep it is, and each step is a few joins over all components at once.

Null roles and texts count as empty.  Turns are taken by ``turn``, nulls first,
then by role and text.  Repeated rows are turns of their own.  Without
conversations there is no node; extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veldcast.llm import ordering

WORD = r"[^\x20\x09-\x0D]++"
#: A beginning is told apart by sums of 32-bit pieces of its turns' digests.
PIECES = [f"piece{i}" for i in range(4)]
NODE = ["conv_id", "depth"]


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn: ``depth``, ``n_turns``, the turn's ``words`` and the sums that identify all turns so far."""
    plain = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = ordering.in_order(plain, "conv_id", ["turn", "role"], ["text"]).select(
        "conv_id",
        "place",
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("said"),
        F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
    )
    counted = ordering.numbered(placed, "conv_id").withColumnsRenamed({"position": "depth", "group_rows": "n_turns"})
    at_depth = F.sha2(F.concat_ws(":", "depth", "said"), 256)
    pieces = {name: F.conv(F.substring(at_depth, 8 * i + 1, 8), 16, 10).cast("bigint") for i, name in enumerate(PIECES)}
    summed = ordering.running_sums(counted.withColumns(pieces), ["conv_id"], "depth", PIECES)
    return summed.select("conv_id", "depth", "n_turns", "words", *[F.col(f"sum_{c}").alias(c) for c in PIECES])


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """``total_<value>`` of the subtree of each node (``conv_id``, ``depth``), itself included.

    ``nodes`` has ``weight``: a positive number per node, added up over its
    subtree.  ``paths`` tells for each conversation that gives its id to a node, and
    each ``depth`` from 1, the ``owner`` of its node there and that node's
    ``parent``.
    """
    top = ["top_conv", "top_depth"]
    first = {"top_conv": F.lit(nodes.agg(F.min("conv_id")).first()[0]), "top_depth": F.lit(0).cast("bigint")}
    totals = [f"total_{v}" for v in values]
    rest = nodes.select(*NODE, "weight", *values, *[F.lit(0).cast("bigint").alias(t) for t in totals]).withColumns(first).checkpoint()
    finished = []
    while not rest.isEmpty():
        whole = rest.groupBy(*top).agg(F.max("weight").alias("whole"))
        centroids = (
            rest.join(whole, top)
            .where("2 * weight >= whole")
            .groupBy(*top)
            .agg(F.max(F.struct("depth", "conv_id", "weight")).alias("c"))
            .select(*top, F.col("c.conv_id").alias("c_conv"), F.col("c.depth").alias("c_depth"), F.col("c.weight").alias("c_weight"))
        )
        # the node one step below the centroid on the way to each node tells whether it lies under the centroid
        child = paths.select("conv_id", (F.col("depth") - 1).alias("c_depth"), F.col("owner").alias("child"), "parent")
        is_centroid = (F.col("conv_id") == F.col("c_conv")) & (F.col("depth") == F.col("c_depth"))
        is_under = F.coalesce((F.col("depth") > F.col("c_depth")) & (F.col("parent") == F.col("c_conv")), F.lit(False))
        dealt = rest.join(centroids, top).join(child, ["conv_id", "c_depth"], "left").withColumns({"is_centroid": is_centroid, "is_under": is_under}).checkpoint()
        sums = (
            dealt.where("is_centroid OR is_under")
            .groupBy("c_conv", "c_depth", *top)
            .agg(
                F.max("c_weight").alias("c_weight"),
                *[F.sum(v).alias(v) for v in values],
                *[F.max(F.when(F.col("is_centroid"), F.col(t))).alias(t) for t in totals],
            )
            .checkpoint()
        )
        finished.append(sums.select(F.col("c_conv").alias("conv_id"), F.col("c_depth").alias("depth"), *[(F.col(v) + F.col(t)).alias(t) for v, t in zip(values, totals)]))
        path = sums.where("c_depth > top_depth").withColumn("depth", F.explode(F.sequence("top_depth", F.col("c_depth") - 1)))
        gains = [F.col("c_weight").alias("gone"), *[F.col(v).alias(f"more_{v}") for v in values]]
        on_path = path.where("depth > 0").withColumnRenamed("c_conv", "conv_id").join(paths, NODE).select(F.col("owner").alias("conv_id"), "depth", *gains)
        at_root = path.where("depth = 0").select(F.col("top_conv").alias("conv_id"), "depth", *gains)
        added = dealt.where("NOT is_centroid").join(on_path.unionByName(at_root), NODE, "left")
        rest = added.select(
            *NODE,
            (F.col("weight") - F.coalesce("gone", F.lit(0))).alias("weight"),
            *values,
            *[(F.col(t) + F.coalesce(f"more_{v}", F.lit(0))).alias(t) for v, t in zip(values, totals)],
            F.when(F.col("is_under"), F.col("child")).otherwise(F.col("top_conv")).alias("top_conv"),
            F.when(F.col("is_under"), F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        ).checkpoint()
    return reduce(DataFrame.unionByName, finished) if finished else rest.select(*NODE, *totals)


def ending_digests(ends: DataFrame) -> DataFrame:
    """Per node ``ends_sha256`` over the ``member`` ids of conversations that end there, ascending, joined by commas.

    Ids are joined piece by piece where they lie in order, so that a node
    where very many conversations end is digested from few long texts.
    """
    key = ends.select(F.struct(*NODE).alias("node"), "member")
    placed = ordering.in_order(key, "node", ["member"])
    pieces = placed.groupBy("node", F.shiftright("place", 33).alias("task")).agg(F.array_join(F.sort_array(F.collect_list("member")), ",").alias("ids"))
    digests = ordering.joined_sha256(pieces.select("node.*", "task", "ids"), NODE, "task", "ids", ",")
    return digests.withColumnRenamed("sha256", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of all ``conversations`` (their ids, also of those without ``turns``).

    Per node: ``conv_id``, its smallest conversation; ``depth``;
    ``parent_conv_id`` (null for the root); ``n_convs`` that start with it;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree;
    ``saved_tokens``, the words that need not be stored again in its subtree;
    ``ends_sha256``, a digest of the conversations that end there.
    """
    rows = beginnings(turns).checkpoint()
    node = ["depth", *PIECES]
    shared = rows.groupBy(*node).agg(
        F.min("conv_id").alias("owner"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"),
    )
    shared = shared.checkpoint()
    owned = rows.join(shared.select(*node, "owner"), node).select("conv_id", "depth", "n_turns", "owner").checkpoint()

    ids = conversations.select("conv_id").distinct()
    silent = ids.join(owned.where("depth = 1"), "conv_id", "left_anti")
    lengths = owned.where("depth = 1").select("conv_id", "n_turns").unionByName(silent.withColumn("n_turns", F.lit(0).cast("bigint")))
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("n_turns") + 1).alias("weight"))
    root = root.where("n_convs > 0").checkpoint()
    root_id = F.lit(root.agg(F.min("conv_id")).first()[0])

    above = owned.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent")).unionByName(
        owned.where("depth = 1").select("conv_id", "depth", root_id.alias("parent"))
    )
    givers = shared.select(F.col("owner").alias("conv_id")).distinct()
    paths = owned.join(above, NODE).join(givers, "conv_id", "left_semi").select(*NODE, "owner", "parent").checkpoint()

    own = shared.select(F.col("owner").alias("conv_id"), "depth", "n_convs", "words", "weight").join(paths.select(*NODE, "parent"), NODE)
    zero = F.lit(0).cast("bigint")
    nodes = own.unionByName(root.select("conv_id", zero.alias("depth"), "n_convs", zero.alias("words"), "weight", F.lit(None).cast("bigint").alias("parent")))
    children = own.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = (
        nodes.join(children, NODE, "left")
        .fillna(0, ["n_children"])
        .withColumns({"leaves": (F.col("n_children") == 0).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("words")})
        .checkpoint()
    )
    totals = subtree_totals(nodes, paths, ["leaves", "saved"])

    ends = owned.where("depth = n_turns").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    at_root = silent.select(root_id.alias("conv_id"), zero.alias("depth"), F.col("conv_id").alias("member"))
    digests = ending_digests(ends.unionByName(at_root))
    return (
        nodes.join(totals, NODE)
        .join(digests, NODE, "left")
        .select(
            *NODE,
            F.col("parent").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            F.col("total_leaves").alias("n_leaves"),
            F.col("total_saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
