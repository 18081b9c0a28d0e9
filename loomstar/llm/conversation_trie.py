"""A trie of conversations: each distinct beginning is a node, with totals over all that continue it.

Totals rise through the trie by time-forward processing: nodes are sorted from the deepest level up,
and each sends its totals to its parent through a priority queue that is read in the same order. The
trie is cut into shards, the largest subtrees with fewer than a set number of conversations. Shards are
worked on side by side; what remains above them is cut again in the same way, up to the root.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstar.session import cut_lineage

#: A shard holds the nodes below a point of the trie that fewer conversations than this reach.
SHARD_MEMBERS = 10_000

#: Messages that a priority queue holds in memory; the rest lie in temporary files of its task.
QUEUE_LENGTH = 100_000

_NODE = ["a", "b"]


class SpillingQueue:
    """A priority queue of tuples that writes sorted runs to temporary files when it grows long."""

    def __init__(self, limit: int = QUEUE_LENGTH):
        self.limit = limit
        self.items: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []  # the next item of each run first
        self.spilled = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            self._advance(self.spilled, self._written(sorted(self.items)))
            self.items = []
            self.spilled += 1

    def pop_while(self, matches: Callable[[tuple], bool]) -> Iterator[tuple]:
        """Take the smallest item as long as it matches."""
        while self.items or self.runs:
            from_run = self.runs and (not self.items or self.runs[0][0] < self.items[0])
            if not matches(self.runs[0][0] if from_run else self.items[0]):
                return
            if from_run:
                item, number, rest = heapq.heappop(self.runs)
                self._advance(number, rest)
                yield item
            else:
                yield heapq.heappop(self.items)

    def _advance(self, number: int, run: Iterator[tuple]) -> None:
        if (item := next(run, None)) is not None:
            heapq.heappush(self.runs, (item, number, run))

    @staticmethod
    def _written(items: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for start in range(0, len(items), 1_000):
            pickle.dump(items[start : start + 1_000], file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                while True:
                    try:
                        yield from pickle.load(file)
                    except EOFError:
                        return

        return read()


def _carried(rows: DataFrame, value: Column, add: Callable, kind: str) -> DataFrame:
    """What the first conversation of each range has gathered in the ranges before.

    At most two values for each range reach the driver.
    """
    each = rows.groupBy("range", "conv_id").agg(value.alias("value"))
    ends = each.groupBy("range").agg(*[f(F.struct("conv_id", "value")).alias(n) for n, f in (("first", F.min), ("last", F.max))])
    found, open_id, gathered = [], None, None
    for row in sorted(ends.collect(), key=lambda r: r["range"]):
        first, last = row["first"], row["last"]
        if first["conv_id"] == open_id:
            found.append((row["range"], open_id, gathered))
        continues = first["conv_id"] == open_id == last["conv_id"]
        open_id, gathered = last["conv_id"], add(gathered, last["value"]) if continues else last["value"]
    return F.broadcast(rows.sparkSession.createDataFrame(found, f"range int, conv_id long, carried {kind}"))


def _digest_numbers(text: Column) -> Column:
    digest = F.sha2(text, 256)
    return F.struct(*[F.conv(F.substring(digest, start, 15), 16, 10).cast("long").alias(n) for n, start in (("a", 1), ("b", 16))])


def conversation_beginnings(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, depth (from 1), bytes of its text, and the keys of its node and of the parent's.

    A node's key joins digests of all its turns, each with its place, by exclusive or. So a beginning
    has the same key in every conversation, and a conversation can be dealt over several tasks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    small = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", content.alias("content"), F.octet_length(text).cast("long").alias("bytes")
    )
    order = ["turn", "content"]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    dealt = cut_lineage(small.repartitionByRange(tasks, "conv_id", *order).withColumn("range", F.spark_partition_id()))
    within = Window.partitionBy("range", "conv_id").orderBy(*order)

    before = _carried(dealt, F.count(F.lit(1)), lambda x, y: x + y, "long")
    placed = dealt.withColumn("place", F.row_number().over(within)).join(before, ["range", "conv_id"], "left")
    placed = placed.withColumn("depth", F.col("place") + F.coalesce("carried", F.lit(0))).drop("carried", "place")
    placed = cut_lineage(placed.withColumn("own", _digest_numbers(F.concat_ws(":", "depth", "content"))).drop("content", "turn"))

    both = F.struct(*[F.bit_xor(f"own.{n}").alias(n) for n in _NODE])
    before = _carried(placed, both, lambda x, y: (x[0] ^ y[0], x[1] ^ y[1]), "struct<a:long,b:long>")
    so_far = Window.partitionBy("range", "conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.select("*", *[F.bit_xor(f"own.{n}").over(so_far).alias(n) for n in _NODE]).join(before, ["range", "conv_id"], "left")
    key = {n: F.col(n).bitwiseXOR(F.coalesce(F.col(f"carried.{n}"), F.lit(0))) for n in _NODE}
    return joined.select(
        "conv_id", "depth", "bytes", *[k.alias(n) for n, k in key.items()],
        *[k.bitwiseXOR(F.col(f"own.{n}")).alias(f"parent_{n}") for n, k in key.items()],
    )


def _digest_ends(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids of the conversations that end there, in order, joined by commas.

    The ids stream through the digest, so any number can end at one node.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, conv_id in zip(*(batch.column(n).to_pylist() for n in ("a", "b", "conv_id")), strict=True):
                if (a, b) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
                else:
                    digest.update(b",%d" % conv_id)
            yield _batch(done)
        if node:
            yield _batch([(*node, digest.hexdigest())])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*_NODE, "ends_sha256"])

    return ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id").mapInArrow(run, "a long, b long, ends_sha256 string")


_TOTALS = ["n_children", "n_leaves", "saved_bytes"]


def _pass_upwards(nodes: DataFrame, queue_length: int) -> DataFrame:
    """Totals of every node of some shards: a, b, parent_a, parent_b, is_top and the totals.

    nodes carry what shards below have sent already, in columns named as the totals.
    """
    taken = ["shard_a", "shard_b", "depth", "a", "b", "parent_a", "parent_b", "own_bytes", *_TOTALS]
    given = ["a", "b", "parent_a", "parent_b", "is_top", *_TOTALS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, queue = None, SpillingQueue(queue_length)
        for batch in batches:
            done = []
            for sa, sb, depth, a, b, pa_, pb, saved, children, leaves, below in zip(*(batch.column(n).to_pylist() for n in taken), strict=True):
                if (sa, sb) != shard:
                    shard, queue = (sa, sb), SpillingQueue(queue_length)
                saved += below
                for message in queue.pop_while(lambda m, me=(-depth, a, b): m[:3] == me):
                    children, leaves, saved = children + 1, leaves + message[3], saved + message[4]
                leaves = leaves if children else 1
                top = (a, b) == shard
                if not top:
                    queue.push((1 - depth, pa_, pb, leaves, saved))
                done.append((a, b, pa_, pb, top, children, leaves, saved))
            columns = list(zip(*done, strict=True)) or [[] for _ in given]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.bool_() if n == "is_top" else pa.int64()) for n, c in zip(given, columns, strict=True)], given)

    schema = ", ".join(f"{n} {'boolean' if n == 'is_top' else 'long'}" for n in given)
    dealt = nodes.select(taken).repartition("shard_a", "shard_b")
    return dealt.sortWithinPartitions("shard_a", "shard_b", F.desc("depth"), "a", "b").mapInArrow(run, schema)


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_members: int = SHARD_MEMBERS, queue_length: int = QUEUE_LENGTH
) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    turns has conv_id, turn, role and text. Turns follow each other by number, null first; those with
    one number by a digest of role and text. A null role or text counts as empty; a turn without conv_id
    is left out. conversations may list further conv_ids, which have no turns.

    Columns: conv_id, the smallest that begins so; depth, the number of turns; parent_conv_id, the conv_id
    of the beginning one turn shorter (null at the root); n_convs, the conversations that begin so;
    n_children, the different next turns; n_leaves, the longest beginnings among those that continue
    this one, itself included; saved_bytes, the text bytes that need not be stored or computed again if
    each of those keeps its last turn once; ends_sha256, a digest of the ids of conversations that end
    here. Without any conversation there are no rows.
    """
    beginnings = cut_lineage(conversation_beginnings(turns))
    lengths = beginnings.groupBy("conv_id").agg(F.max_by(F.struct(*_NODE), "depth").alias("node")).select("conv_id", "node.*")
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
        lengths = listed.join(lengths, "conv_id", "full").select("conv_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in _NODE])
    lengths = cut_lineage(lengths)
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = lengths.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), zero.alias("depth"), "n_convs", "conv_id", zero.alias("bytes"), none.alias("parent_a"), none.alias("parent_b")
    )
    first = lambda *names: [F.min(n).alias(n) for n in names]  # the same in all rows of a node, but for conv_id
    nodes = beginnings.groupBy(*_NODE).agg(F.count(F.lit(1)).alias("n_convs"), *first("depth", "conv_id", "bytes", "parent_a", "parent_b"))
    # Layer 0 has the nodes that fewer than shard_members conversations reach, layer 1 those below its square, and so on.
    n, layer = F.col("n_convs"), F.lit(0)
    for power in range(1, 64):
        if shard_members**power >= 2**63:
            break
        layer = layer + (n >= F.lit(shard_members**power)).cast("int")
    nodes = cut_lineage(nodes.unionByName(root).withColumn("layer", layer))

    # Along a conversation layers never rise, so its first node in a layer is the top of the shard.
    paths = beginnings.select("conv_id", "depth", *_NODE).unionByName(
        lengths.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"))
    )
    tops = paths.join(nodes.select(*_NODE, "layer", F.col("conv_id").alias("named")), _NODE).groupBy("conv_id", "layer").agg(
        F.min(F.struct("depth", *_NODE)).alias("top")
    )
    own_bytes = ((F.col("n_convs") - 1) * F.col("bytes")).alias("own_bytes")
    sharded = cut_lineage(
        nodes.join(tops, ["conv_id", "layer"]).select(
            *_NODE, "parent_a", "parent_b", "depth", "layer", own_bytes, F.col("top.a").alias("shard_a"), F.col("top.b").alias("shard_b")
        )
    )
    layers = sorted(r["layer"] for r in nodes.select("layer").distinct().collect())  # a handful: powers of shard_members
    sent, totals = None, None
    for layer in layers:
        here = sharded.filter(F.col("layer") == layer)
        if sent is None:
            here = here.select("*", *[zero.alias(t) for t in _TOTALS])
        else:
            received = sent.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
                F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes")
            )
            here = here.join(received, _NODE, "left").fillna(0, _TOTALS)
        done = cut_lineage(_pass_upwards(here, queue_length))
        tops_done = done.filter("is_top")
        sent = tops_done if sent is None else sent.unionByName(tops_done)
        totals = done if totals is None else totals.unionByName(done)

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    if totals is None:
        totals = turns.sparkSession.createDataFrame([], ", ".join(f"{c} long" for c in [*_NODE, *_TOTALS]))
    return (
        nodes.join(totals.select(*_NODE, *_TOTALS), _NODE)
        .join(_digest_ends(lengths), _NODE, "left")
        .join(parents, ["parent_a", "parent_b"], "left")
        .select(
            "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", *_TOTALS,
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
