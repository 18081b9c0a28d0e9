"""Hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

Candidates are laid along a Hilbert curve and written as Parquet blocks. Each block has a zone map,
the smallest and largest value of every dimension. Interval arithmetic over it bounds the score that
any row of the block can reach with an anchor, so an anchor visits only blocks that can hold an
answer. Visiting streams the anchors past one block at a time: memory holds one block, whatever
the number of anchors or candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from loomstar.session import cut_lineage, scratch_path

#: Candidates in a block. Larger blocks send anchors to fewer places, smaller ones have tighter bounds.
BLOCK_ROWS = 16_384

#: Zone maps that one task compares with anchors at a time.
ZONES_AT_ONCE = 4_096

#: Bits of the Hilbert curve for each dimension.
CURVE_BITS = 2

_ANCHORS_AT_ONCE = 128
_LEAST, _MOST = -(2**62), 2**62
_WINDOWS = "windows array<struct<positive_id:long,positive_score:long,low:long,high:long>>"
_ANSWER = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector, each component x as floor(scale * x).

    Rows without vec_id, label or vector, or with a null or non-finite component, are left out.
    Of rows that repeat a vec_id the one with the smallest label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter("vec_id is not null and label is not null and embedding is not null").filter(finite)
    # Far beyond any embedding; keeps scores within 64 bits.
    whole = lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-2.0**25)), F.lit(2.0**25))).cast("int")
    vectors = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform("embedding", whole).alias("vector"))
    repeated = usable.groupBy("vec_id").count().filter("count > 1").select(F.col("vec_id").cast("long"))
    if repeated.isEmpty():
        return vectors
    first = vectors.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
    return vectors.join(repeated, "vec_id", "left_anti").unionByName(first.select("vec_id", "first.label", "first.vector"))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of rows of cells, as byte strings that sort like the places.

    cells has one row for each point and numbers below 2**bits. Bit by bit from the top, the cube that
    holds the point is turned or mirrored so that the curve enters it where it left the one before.
    """
    axes = np.ascontiguousarray(cells.T).astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        below = np.uint32((1 << bit) - 1)
        for axis in axes:
            upper = (axis >> np.uint32(bit)) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> np.uint32(bit)) & 1 == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= turned
    planes = [(axes >> np.uint32(bit)) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


class _Vectors:
    """How vectors are stored: their length and the type of their components."""

    def __init__(self, width: int, largest: int):
        self.width, self.largest = max(width, 1), largest
        self.kind = "<i2" if largest < 2**15 else "<i4"
        self.exact_in_floats = self.width * largest * largest < 2**53

    def numbers(self, column: pa.Array) -> np.ndarray:
        """As floats where all scores are exact in them, since those multiply faster."""
        return _matrix(column, self.kind, self.width).astype(np.float64 if self.exact_in_floats else np.int64)


def _lay_along_curve(vectors: DataFrame, form: _Vectors, path: str, block_rows: int, count: int) -> DataFrame:
    """Write vectors as blocks of neighbours on the curve, one file each. Blocks keep to one label where they can."""
    kind, width, largest = form.kind, form.width, form.largest

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            numbers = np.zeros((len(lists), width), kind)
            lengths = np.diff(lists.offsets.to_numpy())
            # A shorter vector counts as if zeros followed.
            numbers[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
            cells = (numbers.astype(np.int64) + largest) * 2**CURVE_BITS // (2 * largest + 1)
            keys = hilbert_keys(cells, CURVE_BITS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([k.tobytes() for k in keys], pa.binary()), pa.array([n.tobytes() for n in numbers], pa.binary())],
                ["vec_id", "label", "place", "vector"],
            )

    placed = vectors.mapInArrow(place, "vec_id long, label long, place binary, vector binary")
    order = ["label", "place", "vec_id"]
    dealt = placed.repartitionByRange(max(1, math.ceil(count / block_rows)), *order)
    dealt.select(F.spark_partition_id().cast("long").alias("block"), "vec_id", "label", "vector").write.partitionBy("block").parquet(path)
    return vectors.sparkSession.read.schema("vec_id long, label long, vector binary, block long").parquet(path)


def _runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of rows that agree in names, each in pieces of at most a batch."""
    for batch in batches:
        if batch.num_rows:
            values = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
            cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
            for i, j in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                yield tuple(v[i] for v in values), batch.slice(i, j - i)


def _meet(kept: DataFrame, asking: DataFrame, tasks: int, prepare: Callable, answer: Callable, schema: str) -> DataFrame:
    """answer(prepare(kept rows), asking rows) for each value of group.

    Kept rows come first in each group, and only they are held; the asking rows stream past.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, ready = None, [], None
        for (group, asks), part in _runs(batches, ["group", "asks"]):
            if group != current:
                current, held, ready = group, [], None
            if not asks:
                held.append(part)
            elif held:
                ready = ready or prepare(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                yield from answer(ready, part)

    both = kept.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.repartition(tasks, "group").sortWithinPartitions("group", "asks", "vec_id").mapInArrow(run, schema)


def _windows_of(part: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row that each window belongs to, and the fields of all windows."""
    lists = part.column("windows")
    inner = lists.flatten()
    owners = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return owners, {n: inner.field(n).fill_null(0).to_numpy() for n in ("positive_id", "positive_score", "low", "high")}


def _bounds(low: np.ndarray, high: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score of each anchor with any vector between low and high of each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _choose_blocks(form: _Vectors, same_label: bool) -> Callable:
    """Answers anchors with the blocks that can hold a row for one of their windows."""

    def answer(zones: tuple, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        blocks, low, high, first, last = zones
        for start in range(0, len(part), _ANCHORS_AT_ONCE):
            some = part.slice(start, _ANCHORS_AT_ONCE)
            least, most = _bounds(low, high, form.numbers(some.column("vector")))
            label = some.column("label").to_numpy()[:, None]
            fits = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
            owners, window = _windows_of(some)
            meets = (least[owners] <= window["high"][:, None]) & (most[owners] >= window["low"][:, None])
            needed = np.zeros(fits.shape, bool)
            np.logical_or.at(needed, owners, meets)
            anchor, zone = np.nonzero(needed & fits)
            chosen = some.select(["vec_id", "label", "vector", "windows"]).take(pa.array(anchor))
            yield pa.RecordBatch.from_arrays([pa.array(blocks[zone]), *chosen.columns], ["group", *chosen.schema.names])

    return answer


def _prepare_zones(form: _Vectors) -> Callable:
    def prepare(rows: pa.RecordBatch) -> tuple:
        first, last = (rows.column(n).to_numpy() for n in ("label", "last_label"))
        return rows.column("vec_id").to_numpy(), form.numbers(rows.column("vector")), form.numbers(rows.column("high")), first, last

    return prepare


def _ranked(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's scores in ascending order with their columns; of equal scores, the first column comes last."""
    n = scores.shape[1]
    if np.abs(scores).max(initial=0) < _MOST // n:
        ranked = np.sort(scores * n + np.arange(n - 1, -1, -1), axis=1)
        return ranked // n, n - 1 - ranked % n
    columns = n - 1 - np.argsort(scores[:, ::-1], axis=1, kind="stable")
    return np.take_along_axis(scores, columns, 1), columns


def _search_block(form: _Vectors, same_label: bool, count: int) -> Callable:
    """Answers anchors with the best rows of a block for each of their windows."""

    def answer(block: tuple, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = block
        for start in range(0, len(part), _ANCHORS_AT_ONCE):
            some = part.slice(start, _ANCHORS_AT_ONCE)
            anchors, own = some.column("vec_id").to_numpy(), some.column("label").to_numpy()
            scores = (form.numbers(some.column("vector")) @ vectors.T).astype(np.int64)
            usable = (labels == own[:, None]) == same_label
            usable &= ids != anchors[:, None]
            lowest = scores.min(initial=0) - 1
            ranked, columns = _ranked(np.where(usable, scores, lowest))
            owners, window = _windows_of(some)
            found = []
            for w, (row, low, high) in enumerate(zip(owners, window["low"], window["high"], strict=True)):
                end = np.searchsorted(ranked[row], high, "right")
                begin = max(end - count, np.searchsorted(ranked[row], max(low, lowest + 1), "left"))
                found += [(w, row, c) for c in range(begin, end)]
            w, row, c = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchors[row], window["positive_id"][w], window["positive_score"][w], ids[columns[row, c]], ranked[row, c])],
                ["anchor_id", "positive_id", "positive_score", "vec_id", "score"],
            )

    return answer


def _prepare_block(form: _Vectors) -> Callable:
    return lambda rows: (rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), form.numbers(rows.column("vector")))


def _survey(blocks: DataFrame, is_anchor: Column, form: _Vectors, positives: int) -> DataFrame:
    """One row with the zone map of each block, and one for each anchor.

    An anchor's window begins at the score of its last positive within its own block: its neighbours
    on the curve often are its neighbours in space, and no worse row can be among its positives.
    """
    prepare, search = _prepare_block(form), _search_block(form, True, positives)
    everything = pa.array([[{"positive_id": 0, "positive_score": 0, "low": _LEAST, "high": _MOST}]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts = None, []
        for (of,), part in _runs(batches, ["block"]):
            if of != block and parts:
                yield from describe(block, parts)
                parts = []
            block = of
            parts.append(part)
        if parts:
            yield from describe(block, parts)

    names = ["vec_id", "label", "last_label", "vector", "high", "low_score"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]

    def describe(block: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).sort_by("vec_id").combine_chunks().to_batches()[0]
        ids, labels, vectors = prepare(rows)
        as_bytes = lambda v: v.astype(form.kind).tobytes()
        zone = [block, int(labels.min()), int(labels.max()), as_bytes(vectors.min(0)), as_bytes(vectors.max(0)), None]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(zone, kinds, strict=True)], names)
        anchors = rows.filter(rows.column("is_anchor"))
        for start in range(0, len(anchors), _ANCHORS_AT_ONCE):
            some = anchors.slice(start, _ANCHORS_AT_ONCE)
            asked = some.append_column("windows", pa.concat_arrays([everything] * len(some)))
            floors: dict[int, list[int]] = {}
            for answers in search((ids, labels, vectors), asked):
                for anchor, score in zip(*(answers.column(n).to_pylist() for n in ("anchor_id", "score")), strict=True):
                    floors.setdefault(anchor, []).append(score)
            low = [min(f) if len(f := floors.get(a, [])) == positives else _LEAST for a in some.column("vec_id").to_pylist()]
            empty = pa.nulls(len(some), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [some.column("vec_id"), some.column("label"), pa.nulls(len(some), pa.int64()), some.column("vector"), empty, pa.array(low, pa.int64())], names
            )

    schema = "vec_id long, label long, last_label long, vector binary, high binary, low_score long"
    return blocks.withColumn("is_anchor", is_anchor).mapInArrow(run, schema)


def _visit(blocks: DataFrame, zones: DataFrame, n_zones: int, anchors: DataFrame, form: _Vectors, same_label: bool, count: int) -> DataFrame:
    """The best count rows for each window of each anchor in every block that can hold one."""
    spread = max(1, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    shards = math.ceil(n_zones / ZONES_AT_ONCE)
    # Every shard of zone maps goes to spread tasks, and each anchor to one of them for each shard.
    shard, copies = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    spread_zones = zones.withColumn("copy", copies).withColumn("group", shard * spread + F.col("copy")).drop("copy")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(spread))
    asking = anchors.withColumn("shard", every_shard).withColumn("group", F.col("shard") * spread + own).drop("shard")
    routed = _meet(
        spread_zones, asking, shards * spread, _prepare_zones(form), _choose_blocks(form, same_label),
        f"group long, vec_id long, label long, vector binary, {_WINDOWS}",
    )
    return _meet(blocks.withColumnRenamed("block", "group"), routed, n_zones, _prepare_block(form), _search_block(form, same_label, count), _ANSWER)


def _leading(answers: DataFrame, by: list[str], count: int) -> DataFrame:
    """The first count answers of each group with their rank."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    vectors has vec_id (unique), label and vector, an array of whole numbers (see integer_vectors).
    A score is the inner product with the anchor; higher comes first, then the smaller vec_id. The
    positives of an anchor are the first other rows of its label. For each, its negatives are the
    first rows of other labels that score from least_percent to most_percent of the positive. An
    anchor without positives, or a positive without negatives, gives no rows. Of vectors of unequal
    length, the shorter counts as if zeros followed.
    """
    spark = vectors.sparkSession
    none = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    size = F.coalesce(F.array_max(F.transform("vector", F.abs)), F.lit(0))
    count, width, largest = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(size)).first()
    if not count:
        return spark.createDataFrame([], none)
    form = _Vectors(width, largest)
    blocks = _lay_along_curve(vectors, form, scratch_path(spark, "candidate-blocks"), block_rows, count)
    survey = cut_lineage(_survey(blocks, is_anchor, form, positives))
    zones = survey.filter("high is not null").drop("low_score")
    n_zones = zones.count()
    window = lambda *fields: F.struct(*[f.cast("long").alias(n) for n, f in zip(("positive_id", "positive_score", "low", "high"), fields, strict=True)])
    anchors = survey.filter("high is null")
    asking = anchors.select("vec_id", "label", "vector", F.array(window(F.lit(0), F.lit(0), F.col("low_score"), F.lit(_MOST))).alias("windows"))
    found = _leading(_visit(blocks, zones, n_zones, asking, form, True, positives), ["anchor_id"], positives)

    floor_percent = lambda score, percent: F.call_function("div", score * percent - F.pmod(score * percent, F.lit(100)), F.lit(100))
    low, high = -floor_percent(-F.col("score"), least_percent), floor_percent(F.col("score"), most_percent)
    windows = found.withColumn("window", window(F.col("vec_id"), F.col("score"), low, high)).filter("window.low <= window.high")
    wanted = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("window").alias("windows"))
    asking = cut_lineage(anchors.select("vec_id", "label", "vector").join(wanted, "vec_id"))
    answers = _leading(_visit(blocks, zones, n_zones, asking, form, False, negatives), ["anchor_id", "positive_id"], negatives)
    return answers.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
