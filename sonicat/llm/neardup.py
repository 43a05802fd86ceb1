"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its five-word shingles; two are linked when their sets'
similarity (intersection over union) reaches a threshold. Documents with the same
set form one class, of which one text takes part in the join.

Each class has ``HASHES`` minwise shingles. A tree sends every class from a node to
``BRANCHES`` children, chosen by the node and named by the minwise shingles found
there, so similar sets tend to take the same path. Nodes of few classes are
compared exhaustively by their minwise shingles, larger ones branch again.
There are as many independent trees as it takes to miss a pair at the threshold at
most once in a million. What they bring together is then confirmed on the full sets.

Within a group, links are followed from document to document, and only documents
that no link has reached yet are compared. A group of copies therefore costs
about as much as reading it, and no list of its pairs is ever made.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicat.llm.frames import light
from sonicat.llm.textbytes import LOWER, NOT_SPACE, RangeHashes, mix64, slices, word_hashes, words
from sonicat.operators.graph import connected_components
from sonicat.workspace import materialize, run_dir

WORDS = 5
#: Threshold as a fraction, numerator and denominator, so that it is compared exactly.
SIMILARITY = (85, 100)
HASHES = 64
#: How often all trees together may miss a pair at the threshold.
MISSED = 1e-6
BRANCHES = 2
DEPTH = 3
#: Classes in a node that is compared exhaustively.
NODE = 1000
#: Shingles (8 bytes each) that one task compares at a time.
BLOCK_SHINGLES = 4_000_000

_FACTORS = mix64(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int = WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted hashes of the distinct shingles) of each text; one of fewer words is a shingle as a whole."""
    for part in slices(column):
        data = LOWER[part.data]
        found = words(data, part.offsets, NOT_SPACE)
        ranges = RangeHashes(word_hashes(data, found))
        first = found.first.tolist()
        ends = np.minimum(np.arange(len(found.starts)) + size, np.repeat(found.first[1:], found.counts))
        keys = ranges.of(np.arange(len(found.starts)), ends)
        for row, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            yield part.first + row, np.unique(keys[a : max(min(a + 1, b), b - size + 1)])


def _digest(shingles: np.ndarray) -> int:
    """A number for the whole set, as a signed 64-bit integer."""
    return int(mix64(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def _minwise(shingles: np.ndarray) -> bytes:
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(lowest, (shingles[k : k + 4096, None] * _FACTORS).min(axis=0), out=lowest)
    return (lowest >> np.uint64(32)).astype("<u4").tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), _digest(s), _minwise(s)) for _, s in shingle_sets(batch["text"])]
        n, digest, lowest = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n, pa.int64()), pa.array(digest, pa.int64()), pa.array(lowest, pa.binary())], names=["id", "n", "key", "lowest"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").reshape(-1, HASHES)


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (``key``, ``node``, ``lowest``) to the children that each class takes from its node."""
    for batch in batches:
        if len(batch) == 0:
            continue
        lowest, node = _matrix(batch["lowest"]), batch["node"].to_numpy().view(np.uint64)
        spot = mix64(node ^ np.uint64(0xB5)) % np.uint64(HASHES)
        for _ in range(BRANCHES):
            value = lowest[np.arange(len(node)), spot.astype(np.int64)].astype(np.uint64)
            child = mix64(node ^ mix64(spot << np.uint64(32) | value))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(child.view(np.int64))], names=["key", "node"])
            # Any step below HASHES leads to another spot.
            spot = (spot + np.uint64(1) + mix64(node ^ np.uint64(0x5B)) % np.uint64(HASHES // 2)) % np.uint64(HASHES)


def _grouped(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows as tables of whole groups, with the place where each group starts (and the end)."""
    waiting: list[pa.RecordBatch] = []

    def ready(table: pa.Table):
        keys = table[by].to_numpy()
        return table, np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))

    for batch in batches:
        if len(batch) == 0:
            continue
        keys = batch[by].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last == 0 and waiting and waiting[-1][by][len(waiting[-1]) - 1].as_py() == keys[0]:
            waiting.append(batch)
            continue
        if last or waiting:
            table = pa.Table.from_batches([*waiting, batch.slice(0, last)])
            if len(table):
                yield ready(table)
        waiting = [batch.slice(last)]
    if waiting:
        yield ready(pa.Table.from_batches(waiting))


def _follow(count: int, near) -> np.ndarray:
    """Per item: the first item of its component. ``near(item, others)`` says which of the others it is linked with."""
    found = np.full(count, -1)
    left = np.arange(count)
    while len(left):
        seed, left = int(left[0]), left[1:]
        found[seed] = seed
        frontier = [seed]
        while frontier and len(left):
            linked = near(frontier.pop(), left)
            found[left[linked]] = seed
            frontier += left[linked].tolist()
            left = left[~linked]
    return found


def _trees(similarity: tuple[int, int]) -> int:
    """How many trees bring a pair of this similarity together but for ``MISSED``, if every node branches to the last."""
    share, apart = similarity[0] / similarity[1], 0.0
    for _ in range(DEPTH):
        apart = (1 - share + share * apart) ** BRANCHES
    return max(1, int(np.ceil(np.log(MISSED) / np.log(apart)))) if apart else 1


def _compare_nodes(batches: Iterator[pa.RecordBatch], similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Links each class of a node to the first of those that its minwise shingles say it may resemble."""
    # Five standard deviations below the expected number of equal ones.
    share = similarity[0] / similarity[1]
    least = HASHES * share - 5 * np.sqrt(HASHES * share * (1 - share))
    for table, edges in _grouped(batches, "node"):
        lowest, keys = _matrix(table["lowest"].combine_chunks()), table["key"].to_numpy()
        one, other = [], []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            own = lowest[a:b]
            if b - a == 2:
                first = np.array([0, 0 if (own[0] == own[1]).sum() >= least else 1])
            else:
                first = _follow(b - a, lambda item, others, own=own: (own[others] == own[item]).sum(axis=1) >= least)
            linked = np.flatnonzero(first != np.arange(b - a))
            one.append(keys[a + first[linked]])
            other.append(keys[a + linked])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(one)), pa.array(np.concatenate(other))], names=["a", "b"])


def _candidates(classes: DataFrame, work: str, similarity: tuple[int, int]) -> DataFrame:
    """(``a``, ``b``) keys of classes that may be similar: enough links to connect every group that the trees find."""
    trees = F.explode(F.array(*[F.lit(int(mix64(np.array([900 + t], dtype=np.uint64)).view(np.int64)[0])) for t in range(_trees(similarity))]))
    frontier = classes.select("key", trees.alias("node"), "lowest")
    links = None
    for depth in range(DEPTH):
        nodes = materialize(frontier.select("key", "node", "lowest").mapInArrow(_branch, "key bigint, node bigint"), f"{work}/nodes-{depth}")
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("key").alias("least")).where("size > 1")
        shared = materialize(nodes.join(sizes, "node"), f"{work}/shared-{depth}")
        small = shared.where(F.col("size") <= NODE).join(classes.select("key", "lowest"), "key").select("node", "key", "lowest")
        found = small.repartition("node").sortWithinPartitions("node").mapInArrow(lambda batches: _compare_nodes(batches, similarity), "a bigint, b bigint")
        large = shared.where(F.col("size") > NODE)
        if depth == DEPTH - 1:
            # Classes that agree so often are one group, which the full sets will sort out.
            found = found.unionByName(large.where("key <> least").select(F.col("least").alias("a"), F.col("key").alias("b")))
        found = materialize(found.distinct(), f"{work}/links-{depth}")
        links = found if links is None else links.unionByName(found)
        if large.isEmpty():
            break
        frontier = large.join(classes.select("key", "lowest"), "key")
    return links.distinct()


def _compare_sets(batches: Iterator[pa.RecordBatch], similarity: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Components of each block by its full sets: (``cluster``, ``key``, ``first``), the least key of the component."""
    least, whole = similarity
    for table, edges in _grouped(batches, "block"):
        keys, raw = table["key"].to_numpy(), table["shingles"].to_pylist()
        firsts = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            sets = [np.frombuffer(s, dtype="<u8") for s in raw[a:b]]
            sizes = np.array([len(s) for s in sets])
            distinct, ranks = np.unique(np.concatenate(sets), return_inverse=True)
            begins = np.cumsum(sizes) - sizes
            marks = np.zeros(len(distinct), dtype=np.int64)
            held: dict[str, np.ndarray] = {}

            def near(item, others, sizes=sizes, begins=begins, ranks=ranks, marks=marks, held=held):
                if "of" not in held or len(others) < 0.7 * len(held["of"]):
                    # The sets of those still in question, one after another.
                    count = sizes[others]
                    starts = np.cumsum(count) - count
                    held.update(of=others, starts=starts, flat=ranks[np.repeat(begins[others] - starts, count) + np.arange(count.sum())])
                own = ranks[begins[item] : begins[item] + sizes[item]]
                marks[own] = 1
                both = np.add.reduceat(marks[held["flat"]], held["starts"])[np.searchsorted(held["of"], others)]
                marks[own] = 0
                return whole * both >= least * (sizes[item] + sizes[others] - both)

            place = _follow(b - a, near)
            lowest = np.full(b - a, np.iinfo(np.int64).max)
            np.minimum.at(lowest, place, keys[a:b])
            firsts.append(lowest[place])
        yield pa.RecordBatch.from_arrays([table["cluster"].combine_chunks(), table["key"].combine_chunks(), pa.array(np.concatenate(firsts))], names=["cluster", "key", "first"])


def _components(sets: DataFrame, work: str, similarity: tuple[int, int], most: int = BLOCK_SHINGLES) -> DataFrame:
    """(``key``, ``first``): the least key that links lead to, for sets in clusters.

    A cluster beyond ``most`` shingles is dealt over blocks. Its blocks' components
    are then joined through one member each, again and again while that helps, and
    at last every set outside the largest component is compared with all others.
    """
    linked = lambda batches: _compare_sets(batches, similarity)
    # By a hash of the block: Spark drops a repartition by the very column of the join before it,
    # and may then turn that join into a broadcast one, which leaves blocks scattered over tasks.
    compare = lambda df: df.repartition(F.xxhash64("block")).sortWithinPartitions("block").mapInArrow(linked, "cluster bigint, key bigint, first bigint")
    weight = sets.groupBy("cluster").agg(F.sum("n").alias("weight"))
    fits = weight.where(F.col("weight") <= most).select("cluster")
    found = compare(sets.join(fits, "cluster").select("cluster", F.col("cluster").alias("block"), "key", "shingles"))
    large = weight.where(F.col("weight") > most)
    if large.isEmpty():
        return found.select("key", "first")

    own = materialize(sets.join(large, "cluster"), f"{work}/large")
    dealt = lambda col, parts, salt: F.pmod(F.xxhash64(col, F.lit(salt)), parts.cast("bigint"))
    blocks = F.ceil(F.col("weight") / most)
    active, links, step = own, [], 0
    while True:
        joined = materialize(compare(active.withColumn("block", F.xxhash64("cluster", dealt("key", blocks, step)))), f"{work}/blocks-{step}")
        links.append(joined.select(F.col("first").alias("a"), F.col("key").alias("b")).where("a <> b"))
        before, after = joined.count(), joined.where("key = first").count()
        active = own.join(joined.where("key = first").select("key"), "key", "left_semi").drop("weight")
        active = active.join(active.groupBy("cluster").agg(F.sum("n").alias("weight")), "cluster")
        step += 1
        if after > 0.7 * before or active.where(F.col("weight") > most).isEmpty():
            break
    joined = materialize(compare(active.withColumn("block", F.xxhash64("cluster", dealt("key", blocks, step)))), f"{work}/blocks-{step}")
    links.append(joined.select(F.col("first").alias("a"), F.col("key").alias("b")).where("a <> b"))

    so_far = _labels(own.select("key"), links, f"{work}/so-far")
    labelled = own.join(so_far, "key")
    counts = labelled.groupBy("cluster", "first").agg(F.count(F.lit(1)).alias("size"))
    main = counts.groupBy("cluster").agg(F.max_by("first", F.struct("size", "first")).alias("main"))
    labelled = labelled.join(main, "cluster")
    rest = labelled.where("first <> main")
    half = F.ceil(2 * F.col("weight") / most)
    shares = rest.groupBy("cluster").agg(F.ceil(2 * F.sum("n") / most).alias("shares"))
    if not rest.isEmpty():
        asked = rest.join(shares, "cluster").withColumn("share", dealt("key", F.col("shares"), -1)).withColumn("part", F.explode(F.sequence(F.lit(0), half - 1)))
        others = labelled.join(shares, "cluster").withColumn("part", dealt("key", half, -2)).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        both = asked.select("cluster", "share", "part", "key", "shingles").unionByName(others.select("cluster", "share", "part", "key", "shingles"))
        both = both.withColumn("block", F.xxhash64("cluster", "share", "part")).dropDuplicates(["block", "key"])
        links.append(materialize(compare(both), f"{work}/rest").select(F.col("first").alias("a"), F.col("key").alias("b")).where("a <> b"))
        so_far = _labels(own.select("key"), links, f"{work}/all")
    return found.select("key", "first").unionByName(so_far)


def _labels(keys: DataFrame, links: list[DataFrame], work: str) -> DataFrame:
    """(``key``, ``first``) of the components that ``links`` make of ``keys``."""
    edges = links[0]
    for more in links[1:]:
        edges = edges.unionByName(more)
    edges = edges.distinct().select(F.col("a").alias("artist_a"), F.col("b").alias("artist_b"), F.lit(1).alias("tracks"))
    return connected_components(keys.select(F.col("key").alias("v")).distinct(), edges, work).select(F.col("v").alias("key"), F.col("label").alias("first"))


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: tuple[int, int] = SIMILARITY, most: int = BLOCK_SHINGLES
) -> DataFrame:
    """Per row: its id, ``n_shingles``, ``component_id`` (least id that links lead to) and ``kept`` (whether that is its own).

    ``similarity`` is the least that links two texts, as a numerator and a
    denominator. Words are runs of visible characters, A-Z lower-cased. A text without words,
    or null, has no shingles and is linked with nothing, and so is a row without
    an id, whose component is null. Rows that repeat an id are linked by their
    own texts each.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "near-duplicates")
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    sketches = materialize(rows.mapInArrow(_sketch, f"id {kind}, n bigint, key bigint, lowest binary"), f"{work}/sketches")
    alike = sketches.where("id is not null and n > 0")
    classes = materialize(alike.groupBy("key").agg(F.min("id").alias("id"), F.max("n").alias("n"), F.max("lowest").alias("lowest")), f"{work}/classes")

    links = materialize(_candidates(classes, work, similarity), f"{work}/links")
    keys = links.select(F.col("a").alias("key")).unionByName(links.select(F.col("b").alias("key"))).distinct()
    clusters = _labels(keys, [links], f"{work}/clusters").withColumnRenamed("first", "cluster")
    members = materialize(classes.select("key", "id", "n").join(clusters, "key"), f"{work}/members")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found, at = batch["key"].to_pylist(), [], []
            for row, shingles in shingle_sets(batch["text"]):
                # A repeated id also brings other texts.
                if _digest(shingles) == keys[row]:
                    at.append(row)
                    found.append(shingles.tobytes())
            some = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([some["cluster"], some["key"], some["n"], pa.array(found, pa.binary())], names=["cluster", "key", "n", "shingles"])

    texts = rows.join(light(members), "id").select("cluster", "key", "n", "text")
    sets = materialize(texts.mapInArrow(full_sets, "cluster bigint, key bigint, n bigint, shingles binary"), f"{work}/sets")
    found = materialize(_components(sets.dropDuplicates(["key"]) if _repeats(sets) else sets, work, similarity, most), f"{work}/components")

    of_class = classes.select("key", "id").join(found, "key", "left").withColumn("first", F.coalesce("first", "key"))
    least = of_class.groupBy("first").agg(F.min("id").alias("component"))
    of_class = of_class.join(least, "first").select("key", "component")
    joined = alike.select("id", "n", "key").join(of_class, "key").select("id", "n", "component")
    alone = sketches.where("id is null or n = 0").select("id", "n", F.col("id").alias("component"))
    both = joined.unionByName(alone)
    return both.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def _repeats(sets: DataFrame) -> bool:
    return not sets.groupBy("key").count().where("count > 1").isEmpty()


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """The documents without those that :func:`near_duplicates` does not keep: of each group the one with the least id stays.

    Rows that repeat an id and its text are such a group as well.
    """
    judged = materialize(near_duplicates(docs, id, text, similarity), f"{run_dir(docs.sparkSession, 'near-duplicates')}/judged")
    dropped = judged.where("not kept").select(id).distinct()
    kept = docs.join(light(dropped), id, "left_anti") if id in docs.columns else docs
    repeated = judged.where(F.col(id).isNotNull()).groupBy(id).count().where("count > 1")
    return kept if repeated.isEmpty() else kept.where(F.col(id).isNull()).unionByName(kept.where(F.col(id).isNotNull()).dropDuplicates([id, text]))
