"""Near-duplicate documents by a chosen-path similarity join.

Every document descends several random trees. At a node it takes the branches named by its
smallest shingles under the node's hash functions, so that similar documents mostly share a path.
Small nodes are compared exhaustively; larger ones branch again, unless their members resemble each
other: more levels wouldn't part them. Documents that share such a node, or still share a large one
after the last level, are one family almost always: they are compared with its most
central member, and those that this doesn't join with the rest with the closest of several central
ones. What then still isn't joined is compared with the whole family, each text with a block of others
at once, so no pair is ever a row.

What the trees give are candidates. A link counts only if the full shingle sets confirm it. For that,
texts stream past the one that they are compared with, so each travels once for many comparisons.
Texts with equal sets are one node of the graph from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstar.llm.text_arrays import mix, powers, slices, text_bytes, words
from loomstar.operators.components import connected_components
from loomstar.session import cut_lineage
from loomstar.sources.tables import read_table

#: Trees, and branches that a document takes at each node below the first level. At a similarity
#: of 0.8 two documents part in one tree with a chance of about 0.2, in all with 0.2**8.
TREES, BRANCHES, LEVELS = 8, 3, 3

#: Documents in a node that are compared with each other.
SMALL_NODE = 32

#: In how many of 64 sketch bits members of a large node differ from its majority, on average, if
#: they are a family. Unrelated texts differ in about 28, two texts at a similarity of 0.8 in 6.4.
FAMILY_SPREAD = 8

#: Central members of a large node that stand for it before all are compared.
CENTRAL = 32

#: Hash functions whose smallest values name branches.
HASHES = 32

#: Hash functions that give one bit each of a sketch. At a similarity of 0.8 sketches differ in 25.6
#: bits on average, with a standard deviation below 5; at 0.5 in 64, unrelated ones in 128.
SKETCH_BITS, MAX_SKETCH_BITS = 256, 50

#: Texts that are compared with one other text in one place; with more, that text goes to several.
TEXTS_PER_PLACE = 500

#: Shingles of a family that one task holds, and those that stream past them.
HELD_SHINGLES, PASSING_SHINGLES = 250_000, 500_000

#: Up to this many ids are sent to all tasks to select texts; beyond, texts are joined by shuffling.
BROADCAST_IDS = 500_000

_MULTIPLIERS = powers(0xD1342543DE82EF95, SKETCH_BITS + 1)[1:]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every distinct shingle of size words, A-Z lower-cased, ordered by text.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    found = words(data, offsets, lower=True)
    first, hashes = found.windows(size)
    text = found.text[first]
    count = np.bincount(found.text, minlength=len(offsets) - 1)
    short = np.flatnonzero((count > 0) & (count < size))
    begin = np.searchsorted(found.text, short)
    whole = [mix(np.bitwise_xor.reduce(mix(found.hash[b : b + n] + np.arange(1, n + 1, dtype=np.uint64)), keepdims=True)) for b, n in zip(begin, count[short], strict=True)]
    text, hashes = np.concatenate((text, short)), np.concatenate((hashes, *whole))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _sets_of(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(texts, bounds, hashes) by slices; the set of text i is hashes[bounds[i]:bounds[i + 1]]."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        text, hashes = shingle_sets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], size)
        yield last - first, np.searchsorted(text, np.arange(last - first + 1)), hashes


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, node, sketch, tokens): node is a hash of the set, null for an empty one."""

    def sketch(batches):
        for batch in batches:
            done = 0
            for count, bounds, hashes in _sets_of(batch.column("text"), shingle_words):
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                node, bits = np.zeros(count, np.uint64), np.zeros((count, SKETCH_BITS // 64), np.uint64)
                tokens = np.zeros((count, HASHES), np.uint32)
                if len(full):
                    starts = bounds[full]
                    node[full] = _node_hash(hashes, starts)
                    for i, multiplier in enumerate(_MULTIPLIERS):
                        least = mix(np.minimum.reduceat(hashes * multiplier, starts))
                        if i < HASHES:
                            tokens[full, i] = least >> np.uint64(32)
                        bits[full, i // 64] |= (least & np.uint64(1)) << np.uint64(i % 64)
                empty = sizes == 0
                lists = lambda rows: pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, count), pa.array(sizes.astype(np.int64)),
                        pa.array(node.view(np.int64), mask=empty), lists(bits.view(np.int64)), lists(tokens.view(np.int32)),
                    ],
                    ["doc_id", "n_shingles", "node", "sketch", "tokens"],
                )
                done += count

    schema = "doc_id long, n_shingles long, node long, sketch array<long>, tokens array<int>"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(sketch, schema)


def _distance(a: str, b: str) -> Column:
    """In how many bits two sketches differ."""
    return sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64)), F.lit(0))


def _alike(percent: int) -> Column:
    """Whether rows x and y can be similar enough, by the sizes of their sets and by sketch."""
    smaller, larger = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    return (100 * smaller >= percent * larger) & (_distance("x.sketch", "y.sketch") <= MAX_SKETCH_BITS)


def _pairs(left: DataFrame, right: DataFrame, apart: Column, percent: int) -> DataFrame:
    """Rows of left as x beside those of right as y that share a path and can be linked."""
    return left.alias("x").join(right.alias("y"), (F.col("x.path") == F.col("y.path")) & apart & _alike(percent))


def _sketch_bit(i: int) -> Column:
    """Bit i of the first 64 in a sketch."""
    return F.shiftright(F.get("sketch", F.lit(0)), i).bitwiseAND(F.lit(1))


def family_nodes(large: DataFrame) -> DataFrame:
    """The paths of those large nodes whose members resemble each other."""
    ones = large.groupBy("path").agg(F.count(F.lit(1)).alias("size"), *[F.sum(_sketch_bit(i)).alias(f"bit{i}") for i in range(64)])
    differing = sum((F.least(F.col(f"bit{i}"), F.col("size") - F.col(f"bit{i}")) for i in range(64)), F.lit(0))
    return ones.filter(differing <= FAMILY_SPREAD * F.col("size")).select("path")


def descend_trees(nodes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """(candidate pairs from small nodes, members of families and of large last nodes)."""
    # Most documents share no path with any other, so paths travel alone until their sizes are known.
    about = nodes.select("node", "n_shingles", "sketch")
    paths = nodes.select("node", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token"))
    paths = paths.withColumn("path", F.xxhash64("tree", "token")).drop("token")
    found, ended = None, []
    for level in range(1, LEVELS + 1):
        sizes = paths.groupBy("path").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        paths = cut_lineage(paths.join(sizes, "path"))
        small = paths.filter(F.col("size") <= SMALL_NODE).select("path", "node").join(about, "node")
        pairs = _pairs(small, small, F.col("x.node") < F.col("y.node"), percent).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        found = pairs if found is None else found.unionByName(pairs)
        paths = paths.filter(F.col("size") > SMALL_NODE).drop("size")
        if level == LEVELS or paths.isEmpty():
            break
        # A family would take all its branches together, at each level three times as many.
        tight = cut_lineage(family_nodes(paths.join(about, "node")))
        ended.append(paths.join(tight, "path", "left_semi").select("path", "node"))
        paths = paths.join(tight, "path", "left_anti")
        branch = [(F.col("tree") * 5 + 3 * level + i) % (HASHES - TREES) + TREES for i in range(BRANCHES)]
        tokens = F.array(*[F.struct(F.lit(i).alias("i"), F.get("tokens", b).alias("token")) for i, b in enumerate(branch)])
        paths = paths.join(nodes.select("node", "tokens"), "node").withColumn("next", F.explode(tokens))
        paths = cut_lineage(paths.select("node", "tree", F.xxhash64("path", "next.i", "next.token").alias("path")))
    large = paths.select("path", "node")
    for family in ended:
        large = large.unionByName(family)
    return found.distinct(), large.join(about, "node")


def central_members(large: DataFrame) -> DataFrame:
    """The CENTRAL members of each large node, by place from 1, that are closest to the majority in every one of 64 sketch bits."""
    part = F.get("sketch", F.lit(0))
    majority = large.groupBy("path").agg(F.count(F.lit(1)).alias("size"), *[F.sum(_sketch_bit(i)).alias(f"bit{i}") for i in range(64)])
    center = F.lit(0).cast("long")
    for i in range(64):
        center = center.bitwiseOR(F.when(2 * F.col(f"bit{i}") > F.col("size"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    placed = large.join(majority.select("path", center.alias("center")), "path")
    order = Window.partitionBy("path").orderBy(F.bit_count(part.bitwiseXOR(F.col("center"))), "node")
    return placed.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= CENTRAL).drop("center")


def _outside(members: DataFrame) -> DataFrame:
    """Members of large nodes that aren't in the largest component there, with the node's size."""
    counts = members.groupBy("path", "node_component").count()
    main = counts.groupBy("path").agg(F.max_by("node_component", F.struct("count", "node_component")).alias("main"), F.sum("count").alias("size"))
    return members.join(main, "path").filter("node_component <> main").drop("main")


def _node_hash(hashes: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """One hash for each set, whatever the order of its shingles."""
    return mix(np.add.reduceat(mix(hashes + np.uint64(1)), np.zeros(1, np.int64) if starts is None else starts))


def _texts_at(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """wanted with the texts of its doc_ids, each place in one task, those that follow last."""
    wanted = cut_lineage(wanted)
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return docs.select("doc_id", "text").join(wanted, "doc_id").repartition("place").sortWithinPartitions("place", "follows")


def confirm_links(pairs: DataFrame, docs: DataFrame, ids: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. ids has one doc_id for each node."""
    places = F.ceil(F.col("count") / TEXTS_PER_PLACE)
    placed = pairs.join(pairs.groupBy("a").count(), "a").withColumn("place", F.xxhash64("a", F.pmod(F.xxhash64("b"), places)))
    first = placed.select(F.col("a").alias("node"), "place", F.lit(False).alias("follows")).distinct()
    roles = first.unionByName(placed.select(F.col("b").alias("node"), "place", F.lit(True).alias("follows")))
    texts = _texts_at(roles.join(ids, "node"), docs).select("place", "follows", "node", "text")

    def confirm(batches):
        place, a, against = None, None, None
        for batch in batches:
            places, follows = batch.column("place").to_pylist(), batch.column("follows").to_pylist()
            nodes, done, good = batch.column("node").to_numpy(), 0, []
            for count, bounds, hashes in _sets_of(batch.column("text"), shingle_words):
                for i in range(count):
                    row, own = done + i, hashes[bounds[i] : bounds[i + 1]]
                    # Where a doc_id repeats with other texts, only the text that the node stands for counts.
                    if not len(own) or _node_hash(own)[0] != nodes[row].view(np.uint64):
                        continue
                    if not follows[row]:
                        place, a, against = places[row], nodes[row], own.copy()
                    elif places[row] == place:
                        common = len(np.intersect1d(against, own, assume_unique=True))
                        if 100 * common >= percent * (len(against) + len(own) - common):
                            good.append((a, nodes[row]))
                done += count
            columns = np.array(good, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b"])

    return texts.mapInArrow(confirm, "a long, b long").distinct()


def families(large: DataFrame, centers: DataFrame) -> DataFrame:
    """large with nodes merged into the largest one that their center is in.

    Similar documents share many nodes. Merged, these are few, and who shared one still does.
    """
    sizes = large.groupBy("path").agg(F.count(F.lit(1)).alias("size"))
    largest = large.join(sizes, "path").groupBy("node").agg(F.max_by("path", F.struct("size", "path")).alias("family"))
    merged = centers.select("path", "node").join(largest, "node").select("path", "family")
    return large.join(merged, "path").select(F.col("family").alias("path"), "node", "n_shingles").distinct()


def link_components(members: DataFrame, docs: DataFrame, ids: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of one family that are in different components so far.

    Those outside the family's largest component are held in blocks, and all members stream past.
    A member gets one link to each component that it belongs with.
    """
    outside = _outside(members)
    blocks = outside.groupBy("path").agg(F.ceil(F.sum("n_shingles") / HELD_SHINGLES).alias("blocks"))
    parts = members.groupBy("path").agg(F.ceil(F.sum("n_shingles") / PASSING_SHINGLES).alias("parts"))
    grid = blocks.join(parts, "path")
    own = lambda count: F.pmod(F.xxhash64("node"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    held = outside.join(grid, "path").withColumn("block", own("blocks")).withColumn("part", every("parts"))
    passing = members.join(grid, "path").withColumn("part", own("parts")).withColumn("block", every("blocks"))
    row = ["node", "node_component", F.xxhash64("path", "block", "part").alias("place")]
    roles = held.select(*row, F.lit(False).alias("follows")).unionByName(passing.select(*row, F.lit(True).alias("follows")))
    texts = _texts_at(roles.join(ids, "node"), docs).select("place", "follows", "node", "node_component", "text")

    def link(batches):
        place, block, held = None, None, []
        for batch in batches:
            places, follows = batch.column("place").to_pylist(), batch.column("follows").to_pylist()
            nodes, components = batch.column("node").to_numpy(), batch.column("node_component").to_numpy()
            done, good = 0, []
            for count, bounds, hashes in _sets_of(batch.column("text"), shingle_words):
                for row in range(done, done + count):
                    own = hashes[bounds[row - done] : bounds[row - done + 1]]
                    if not len(own) or _node_hash(own)[0] != nodes[row].view(np.uint64):
                        continue
                    if places[row] != place:
                        place, block, held = places[row], None, []
                    if not follows[row]:
                        held.append((nodes[row], components[row], own.copy()))
                    elif held:
                        block = block or SetBlock([h[2] for h in held])
                        others = {held[i][1]: held[i][0] for i in block.similar(own, percent)}
                        good += [(other, nodes[row]) for component, other in others.items() if component != components[row]]
                done += count
            columns = np.array(good, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b"])

    return texts.mapInArrow(link, "a long, b long").distinct()


class SetBlock:
    """Sets of hashes that another set is compared with at once."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.hashes, self.at = np.unique(np.concatenate(sets), return_inverse=True)
        self.shared = np.zeros(len(self.hashes), np.int32)

    def similar(self, own: np.ndarray, percent: int) -> list[int]:
        """Which sets share with own at least percent of the hashes that either has."""
        place = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
        place = place[self.hashes[place] == own]
        if 100 * len(place) < percent * len(own):
            return []
        self.shared[place] = 1
        common = np.add.reduceat(self.shared[self.at], self.starts)
        self.shared[place] = 0
        return np.flatnonzero(100 * common >= percent * (self.sizes + len(own) - common)).tolist()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of docs: doc_id, n_shingles, component_id (the smallest doc_id of its group) and kept.

    Documents are linked if the shingles they share are at least percent of those either has. A
    null text, or one without words, is linked with nothing. Rows with equal texts always share a
    group; a row is kept if its doc_id is the group's smallest. A row without doc_id is kept only
    if nothing in its group has one.
    """
    rows = cut_lineage(sketch_documents(docs, shingle_words))
    sets = rows.filter("node is not null and doc_id is not null").groupBy("node")
    nodes = cut_lineage(sets.agg(F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("n_shingles", "sketch", "tokens")]))
    ids = nodes.select("node", "doc_id")
    candidates, large = descend_trees(nodes, percent)
    candidates, large = cut_lineage(candidates), cut_lineage(large)

    # First one link for each document: to the center of a large node or else to its first candidate.
    # A document has many large nodes; where all take the smallest center, a family has few.
    central = cut_lineage(central_members(large))
    centers = central.filter("place = 1")
    around = _pairs(large, centers, F.col("x.node") != F.col("y.node"), percent).select(F.col("x.node").alias("b"), F.col("y.node").alias("a"))
    around = cut_lineage(around.distinct())
    between_centers = around.join(centers.select(F.col("node").alias("b")).distinct(), "b", "left_semi")
    star = around.groupBy("b").agg(F.min("a").alias("a"))
    nearest = candidates.groupBy("b").agg(F.min("a").alias("a")).join(star, "b", "left_anti")
    first = star.unionByName(nearest).unionByName(between_centers).select("a", "b").distinct()
    links = cut_lineage(confirm_links(cut_lineage(first), docs, ids, shingle_words, percent))
    groups = cut_lineage(connected_components(links))

    def placed(rows: DataFrame, node: str = "node") -> DataFrame:
        """rows with the component that node belongs to so far."""
        known = groups.select(F.col("node").alias(node), F.col("component").alias(f"{node}_component"))
        return rows.join(known, node, "left").withColumn(f"{node}_component", F.coalesce(f"{node}_component", node))

    # Then only what still lies between different components: first by way of the central members.
    apart = F.col("x.node_component") != F.col("y.node_component")
    central = cut_lineage(placed(central))
    outside = _outside(placed(large)).groupBy("node").agg(F.max_by(F.struct("path", "n_shingles", "sketch", "node_component"), F.struct("size", "path")).alias("one"))
    closest = F.min_by("y.node", F.struct(_distance("x.sketch", "y.sketch"), "y.node"))
    to_central = _pairs(outside.select("node", "one.*"), central, apart, percent).groupBy(F.col("x.node").alias("b")).agg(closest.alias("a"))
    between = _pairs(central, central, apart & (F.col("x.node") < F.col("y.node")), percent).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    rest = placed(placed(candidates, "a"), "b").filter("a_component <> b_component").select("a", "b")
    rest = cut_lineage(rest.unionByName(to_central.select("a", "b")).unionByName(between).distinct())
    if not rest.isEmpty():
        links = cut_lineage(links.unionByName(confirm_links(rest, docs, ids, shingle_words, percent)))
        groups = cut_lineage(connected_components(links))

    # Last whole families, as far as they are still in different components.
    members = cut_lineage(placed(families(large, centers)))
    more = cut_lineage(link_components(members, docs, ids, shingle_words, percent))
    if not more.isEmpty():
        groups = cut_lineage(connected_components(links.unionByName(more)))

    joined = ids.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = joined.join(smallest, "component").select("node", "component_id")
    return rows.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.col("component_id").isNull()).alias("kept"),
    )


def word_pair_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=2)


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """docs with one document of each near-duplicate group, the one with the smallest doc_id.

    Of rows that repeat that doc_id one stays. Rows without doc_id all stay.
    """
    groups = cut_lineage(near_duplicate_groups(docs, shingle_words, percent).filter("doc_id is not null"))
    dropped = cut_lineage(groups.filter("not kept").select("doc_id").distinct())
    if dropped.count() <= BROADCAST_IDS:
        dropped = F.broadcast(dropped)  # else every text would be shuffled
    repeated = groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
