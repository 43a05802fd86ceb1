"""The trie of conversation prefixes: which turns conversations have in common from their start on.

It is built as a burst trie. Conversations lie in containers, at first all in one. A
container that holds more than ``CAPACITY`` different ones bursts: the turns that all
of them share become trie nodes, its heads, and the conversations move to containers of
their own by the next turn. A container that is small enough is sorted, and one sweep
over it gives the nodes below. Sums over the whole subtree of a head come from a count
over the containers below it.

A task holds the turn ids of a conversation (20 bytes each), never its texts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.workspace import materialize

#: Different conversations that a container may hold.
CAPACITY = 2000

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ending binary"
_NAMES = [field.split()[0] for field in NODE.split(", ")]

# The words in a turn's text, which the last four bytes of its id hold.
_WORDS = "CAST(conv(hex(substring({turn}, 17, 4)), 16, 10) AS BIGINT)"


class Trie(NamedTuple):
    """``nodes``: one row for each distinct prefix; ``endings``: (conv_id, ending), the node at which each conversation ends."""

    nodes: DataFrame
    endings: DataFrame


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path): the ids of each conversation's turns, in order. An id is a digest of role and text, and the text's words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.unhex(F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0"))
    each = turns.select("conv_id", F.struct("turn", F.concat(digest, words).alias("id")).alias("at"))
    if conversations is not None:
        each = each.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return each.groupBy("conv_id").agg(F.array_sort(F.collect_list("at")).alias("turns")).select("conv_id", F.col("turns.id").alias("path"))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers whose rows come sorted by container and path.

    A node waits for its parent's smallest conversation; the top node of a container has
    it from the head above. ``above`` and ``container`` are given for top nodes only.
    """
    done, container, path, nodes = [], None, [], []

    def close(depth: int) -> None:
        """Finish the open nodes deeper than ``depth``."""
        while nodes and nodes[-1]["depth"] > depth:
            node = nodes.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("words")
            for child in node.pop("waiting"):
                child["parent_conv_id"] = node["conv_id"]
                done.append(child)
            if not nodes:
                done.append(node)
                return
            parent = nodes[-1]
            parent["waiting"].append(node)
            parent["n_children"] += 1
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                parent[total] += node[total]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, _SWEPT)

    for batch in batches:
        for row in batch.to_pylist():
            turns, top = row["path"], row["depth"]
            if row["container"] != container:
                close(-1)
                container, path = row["container"], None
            shared = top - 1
            if path is not None:
                shared = next((i for i, (a, b) in enumerate(zip(path, turns)) if a != b), min(len(path), len(turns)))
                close(shared)
            for depth in range(shared + 1, len(turns) + 1):
                nodes.append({
                    "depth": depth, "conv_id": row["conv_id"], "parent_conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0,
                    "ending": None, "words": int.from_bytes(turns[depth - 1][16:]) if depth else 0, "waiting": [], "container": None, "above": None,
                })
                if depth == top:
                    nodes[-1] |= {"container": container, "above": row["above"], "parent_conv_id": row["parent_conv_id"]}
            last, path = nodes[-1], turns
            last["n_convs"] += row["n"]
            last["ending"] = row["ending"]
        yield batch_of(done)
        done.clear()
    close(-1)
    yield batch_of(done)


_SWEPT = pa.schema([(name, pa.binary() if name == "ending" else pa.int64()) for name in _NAMES] + [("container", pa.binary()), ("above", pa.list_(pa.binary()))])


def _burst(rows: DataFrame, work: str, capacity: int) -> tuple[DataFrame, list[DataFrame]]:
    """Divide the conversations into containers of at most ``capacity``; also the containers that burst, one table for each round."""
    final, heads, step = None, [], 0
    while True:
        totals = rows.groupBy("container").agg(
            F.count(F.lit(1)).alias("size"), F.sum("n").alias("n_convs"), F.min("conv_id").alias("first"), F.min("path").alias("low"), F.max("path").alias("high")
        )
        large = totals.where(F.col("size") > capacity)
        # Turns that the first and the last path in order share are shared by all between them.
        length = F.expr("array_position(zip_with(low, high, (a, b) -> coalesce(a = b, false)), false) - 1").alias("length")
        large = materialize(large.select("container", "n_convs", "first", F.col("low").alias("sample"), length), f"{work}/large-{step}")
        if large.isEmpty():
            return (rows if final is None else final.unionByName(rows)), heads
        joined = rows.join(large.withColumnRenamed("n_convs", "all"), "container", "left")
        small = joined.where(F.col("length").isNull()).select(rows.columns)
        final = small if final is None else final.unionByName(small)
        inside = joined.where(F.col("length").isNotNull())
        next_turn = F.get("path", F.col("length"))
        ended = inside.where(next_turn.isNull()).select("container", "ending")
        tops = rows.select("container", "depth", "parent_conv_id", "above").dropDuplicates(["container"])
        heads.append(materialize(large.join(tops, "container").join(ended, "container", "left"), f"{work}/heads-{step}"))
        moved = inside.where(next_turn.isNotNull()).select(
            F.unhex(F.md5(F.concat("container", next_turn))).alias("container"),
            (F.col("length") + 1).alias("depth"),
            F.col("first").alias("parent_conv_id"),
            F.concat("above", F.array("container")).alias("above"),
            "path", "conv_id", "n", "ending",
        )
        rows = materialize(moved, f"{work}/moved-{step}")
        step += 1


def _head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes that all conversations of a burst container share; ``tops`` are the top nodes of the containers left."""
    # The turn of each node, from the last one up; the root has none.
    turns = F.expr(f"transform(sequence(length, depth, -1L), d -> if(d = 0, 0L, coalesce({_WORDS.format(turn='get(sample, d - 1)')}, 0L)))")
    heads = heads.withColumn("words", turns)
    own = (F.col("n_convs") - 1) * F.aggregate("words", F.lit(0).cast("bigint"), lambda total, words: total + words)
    below = tops.select("above", "n_leaves", "saved_tokens").unionByName(heads.select("above", F.lit(0).cast("bigint").alias("n_leaves"), own.alias("saved_tokens")))
    spread = below.select(F.posexplode("above").alias("at", "container"), (F.col("at") == F.size("above") - 1).alias("child"), "n_leaves", "saved_tokens")
    sums = spread.groupBy("container").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"), F.sum(F.col("child").cast("bigint")).alias("children"))
    chain = heads.join(sums, "container").select("*", F.posexplode("words").alias("up", "_"))
    saved = F.aggregate(F.slice("words", F.lit(1), F.col("up") + 1), F.lit(0).cast("bigint"), lambda total, words: total + words)
    depth = F.col("length") - F.col("up")
    return chain.select(
        F.col("first").alias("conv_id"),
        depth.alias("depth"),
        F.when(depth == F.col("depth"), F.col("parent_conv_id")).otherwise(F.col("first")).alias("parent_conv_id"),
        "n_convs",
        F.when(F.col("up") == 0, F.col("children")).otherwise(F.lit(1).cast("bigint")).alias("n_children"),
        "n_leaves",
        (F.col("below") + (F.col("n_convs") - 1) * saved).alias("saved_tokens"),
        F.when(F.col("up") == 0, F.col("ending")).alias("ending"),
    )


def prefix_trie(turns: DataFrame, work: str, conversations: DataFrame | None = None, capacity: int = CAPACITY) -> Trie:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text), ordered by turn, null first.

    A node stands for one sequence of first turns; its conversations are those that start
    with it. Its row names their smallest id and that of its parent, and counts them, its
    children, the leaves below it and ``saved_tokens``: the words that need not be read
    again where conversations share a turn, in its whole subtree.

    A null role or text counts as empty, and turns with equal numbers are ordered by
    content. ``conversations`` may name ids without any turn, which end at the root.
    Rows without a conv_id are left out; without conversations there are no nodes.
    ``work`` is a shared folder.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    joined = F.concat_ws("", F.transform("path", F.hex))
    paths = materialize(_paths(turns, conversations).withColumn("ending", F.unhex(F.md5(joined))), f"{work}/paths")
    different = paths.groupBy("ending").agg(F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    start = different.select(
        F.lit(b"").alias("container"), F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        F.array().cast("array<binary>").alias("above"), "path", "conv_id", "n", "ending",
    )
    rows, bursts = _burst(materialize(start, f"{work}/different"), work, capacity)
    sorted_rows = rows.repartition("container").sortWithinPartitions("container", "path")
    swept = materialize(sorted_rows.mapInArrow(_sweep, f"{NODE}, container binary, above array<binary>"), f"{work}/swept")
    nodes = swept.select(_NAMES)
    if bursts:
        heads = bursts[0]
        for more in bursts[1:]:
            heads = heads.unionByName(more)
        nodes = nodes.unionByName(_head_nodes(heads, swept.where(F.col("container").isNotNull())))
    return Trie(nodes, paths.select("conv_id", "ending"))
