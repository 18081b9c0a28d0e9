"""Long byte strings that occur more than once in a corpus, found with a run-length index.

A string of 400 bytes has an anchor: of all 128-byte strings in it, the one with the smallest
hash. The strings of a text are taken in pieces: neighbours with one anchor, at about the same
distance from it. Equal strings stand in pieces that share a core, the bytes that all strings of
such a piece have in common. So first only hashes of cores and pieces are shuffled. A piece that
occurs twice is repeated as a whole. Text is fetched only for pieces whose core stands in
different ones, each of them once, which are those next to a difference between copies.

Tasks index the pieces of many cores: they build the Burrows-Wheeler transform and sample how far
each suffix matches its neighbour only at the ends of the transform's runs. Elsewhere the length
follows from the sample before, one less for each byte, which gives the matching statistics of
all positions in one stream. A core with more pieces than fit an index is split by longer cores:
its pieces are cut finer and searched in the same way, down to pieces of a single string.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.text_arrays import leftmost_smallest, prefix_hashes, ragged, range_hashes, slices, text_bytes
from loomstar.session import scratch_path
from loomstar.sources.tables import read_table

#: Bytes that must repeat, and bytes in an anchor.
LENGTH, ANCHOR = 400, 128

#: Distances from the anchor that one piece spans, at first and after each split of a core.
PIECES = (128, 16, 1)

#: Different pieces of one core that go into one index, and bytes of text in an index.
INDEXED_PIECES, INDEX_BYTES = 2_000, 1 << 20

#: Bits of the filter of repeated anchors that every task gets (32 MB at most, whatever the corpus).
FILTER_BITS = 28


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first, last, place, key): the strings that start at first ... last have the anchor at place, with hash key."""
    span = LENGTH - ANCHOR + 1
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes = range_hashes(prefix_hashes(data), starts, starts + ANCHOR)
    place = leftmost_smallest(hashes, span)
    text = np.searchsorted(offsets, starts[: len(place)], "right") - 1
    inside = np.flatnonzero(offsets[text + 1] - starts[: len(place)] >= LENGTH)
    if not len(inside):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    new = np.ones(len(inside), bool)
    new[1:] = (place[inside[1:]] != place[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]])
    head = np.flatnonzero(new)
    first, last = inside[head], inside[np.concatenate((head[1:], [len(inside)])) - 1]
    return text[first], first, last, place[first], hashes[place[first]]


def _anchor_slices(column: pa.Array):
    data, offsets = text_bytes(column)
    for low, high in slices(offsets):
        part = data[offsets[low] : offsets[high]]
        yield low, part, offsets[low:high] - offsets[low], *_anchors(part, offsets[low : high + 1] - offsets[low])


def _pieces(data: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(row, low, high, core, piece): the strings that start at first ... last, cut by their distance from the anchor.

    Pieces at either end may hold fewer strings, so the core is placed by the anchor.
    """
    nearest, farthest = (anchor - last) // size, (anchor - first) // size
    row = np.repeat(np.arange(len(first)), farthest - nearest + 1)
    begin = anchor[row] - ragged(nearest, farthest - nearest + 1) * size
    low, high = np.maximum(first[row], begin - size + 1), np.minimum(last[row], begin)
    sums = prefix_hashes(data)
    core, piece = range_hashes(sums, begin, begin - size + 1 + LENGTH), range_hashes(sums, low, high + LENGTH)
    return row, low, high, core.view(np.int64), piece.view(np.int64)


def sort_suffixes(data: np.ndarray) -> np.ndarray:
    """The positions of data in the order of the bytes from there to the end.

    Each turn joins as many ranks of neighbouring pieces as fit 63 bits, so few turns are needed,
    and sorts only the suffixes that still tie with others.
    """
    size, covered = len(data), 1
    present = np.bincount(data, minlength=256) > 0
    rank, different = np.zeros(size + 1, np.int64), int(present.sum())  # from 1; 0 stands for the end
    rank[:size] = np.cumsum(present)[data]
    order, slots, tied = np.empty(size, np.int64), np.arange(size), np.arange(size)
    while len(tied):
        parts = int(63 / np.log2(different + 1))
        key = rank[tied]
        for part in range(1, parts):
            key *= different + 1
            key += rank[np.minimum(tied + part * covered, size)]
        covered *= parts
        turn = np.argsort(key)
        tied, key = tied[turn], key[turn]
        order[slots] = tied
        new = np.ones(len(tied) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        # The rank is the first place of all suffixes that tie, so settled ones keep theirs.
        rank[tied] = slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(tied)), 0))] + 1
        different = size
        rest = ~(new[:-1] & new[1:])
        slots, tied = slots[rest], tied[rest]
    return order


def common_lengths(sums: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bytes from the positions one[i] and other[i] on are equal."""
    size = len(sums) - 1
    length, room = np.zeros(len(one), np.int64), size - np.maximum(one, other)

    def extend(rows: np.ndarray, step: int) -> np.ndarray:
        rows = rows[length[rows] + step <= room[rows]]
        a, b = one[rows] + length[rows], other[rows] + length[rows]
        rows = rows[range_hashes(sums, a, a + step) == range_hashes(sums, b, b + step)]
        length[rows] += step
        return rows

    rows, step = np.arange(len(one)), 2 * LENGTH
    while len(rows):
        rows = extend(rows, step)
        step *= 2
    for power in range(step.bit_length(), -1, -1):
        # Only what matched 2 * LENGTH bytes can go on for longer than that.
        extend(np.flatnonzero(length >= 2 * LENGTH) if 2**power >= 2 * LENGTH else np.arange(len(one)), 2**power)
    return length


def matching_suffixes(data: np.ndarray) -> np.ndarray:
    """For each position, how many bytes from there also stand elsewhere in data; in full."""
    size = len(data)
    order = sort_suffixes(data)
    transform = np.where(order > 0, data[order - 1].astype(np.int64), -1)
    sums = prefix_hashes(data)
    longest = np.zeros(size, np.int64)
    run_end = np.flatnonzero(transform[1:] != transform[:-1])
    length = common_lengths(sums, order[run_end], order[run_end + 1])
    for own, alone in ((order[run_end + 1], order[0]), (order[run_end], order[-1])):
        samples = np.full(size, -1, np.int64)
        samples[own] = length + own
        samples[alone] = alone  # it has no neighbour on this side
        before = np.maximum.accumulate(np.where(samples >= 0, np.arange(size), -1))
        longest = np.maximum(longest, np.where(before >= 0, samples[before] - np.arange(size), 0))
    return longest


PLACE = "doc_id long, text_hash long, low int, high int"
PIECE = f"{PLACE}, anchor int, core long, piece long"


def _place_columns(rows: list[pa.Array], *numbers: np.ndarray) -> list[pa.Array]:
    return [*rows, *(pa.array(n.astype(np.int32)) for n in numbers)]


def _fetch(batches):
    """The bytes of the pieces wanted of each text."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        wanted = batch.column("wanted")
        owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
        fields = wanted.flatten()
        low, high = (fields.field(c).to_numpy().astype(np.int64) for c in ("low", "high"))
        for start in range(0, len(owner), 10_000):
            part = slice(start, start + 10_000)
            lengths = high[part] - low[part] + LENGTH
            ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            text = data[ragged(offsets[owner[part]] + low[part], lengths)]
            rows = batch.select(["doc_id", "text_hash"]).take(pa.array(owner[part]))
            own = fields.slice(start, len(lengths))
            names = ["low", "high", "anchor", "core", "variety"]
            content = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(text)])
            yield pa.RecordBatch.from_arrays([*rows.columns, *(own.field(c) for c in names), content], ["doc_id", "text_hash", *names, "content"])


def _index(batches):
    """Runs of strings, from start low to high of a text, that also stand in another piece."""

    def search(block: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"\xff".join(row[-1] for row in block) + b"\xff", np.uint8)  # no byte of UTF-8
        size = np.array([len(row[-1]) for row in block])
        begin = np.cumsum(size + 1) - size - 1
        repeated = matching_suffixes(data) >= LENGTH
        piece, offset = np.repeat(np.arange(len(size)), size - LENGTH + 1), ragged(np.zeros(len(size), np.int64), size - LENGTH + 1)
        good = np.concatenate(([False], repeated[begin[piece] + offset], [False]))
        edge = np.concatenate(([True], piece[1:] != piece[:-1], [True]))
        low = np.flatnonzero(good[1:-1] & (~good[:-2] | edge[:-1]))
        high = np.flatnonzero(good[1:-1] & (~good[2:] | edge[1:]))
        rows = [pa.array([row[i] for row in block], pa.int64()).take(pa.array(piece[low])) for i in (1, 2)]
        start = np.array([row[3] for row in block])[piece[low]]
        return pa.RecordBatch.from_arrays(_place_columns(rows, start + offset[low], start + offset[high]), ["doc_id", "text_hash", "low", "high"])

    block, held = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("core", "doc_id", "text_hash", "low", "content")), strict=True):
            if held >= INDEX_BYTES and row[0] != block[-1][0]:
                yield search(block)
                block, held = [], 0
            block.append(row)
            held += len(row[-1])
    if block:
        yield search(block)


def _finer(size: int):
    """Cuts pieces with their text into smaller ones."""

    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("content"))
            start, anchor = (batch.column(c).to_numpy().astype(np.int64) for c in ("low", "anchor"))
            for a, b in slices(offsets):
                begin = offsets[a:b] - offsets[a]
                shift = start[a:b] - begin
                last = offsets[a + 1 : b + 1] - offsets[a] - LENGTH
                row, low, high, core, piece = _pieces(data[offsets[a] : offsets[b]], begin, last, anchor[a:b] - shift, size)
                rows = batch.select(["doc_id", "text_hash"]).take(pa.array(row + a)).columns
                columns = _place_columns(rows, low + shift[row], high + shift[row], anchor[a:b][row])
                yield pa.RecordBatch.from_arrays([*columns, pa.array(core), pa.array(piece)], ["doc_id", "text_hash", "low", "high", "anchor", "core", "piece"])

    return cut


def _anchored_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all texts whose anchor may occur twice."""

    def keys(batches):
        for batch in batches:
            for *_, key in _anchor_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["key"])

    # A filter of anchors that occur twice. What passes it by chance only costs time.
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    slots = docs.select("text").mapInArrow(keys, "key long").groupBy("key").count().filter("count > 1").select(place.alias("slot"))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))"))
    packed = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(bits.alias("bits")).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((packed["word"].to_numpy(np.int64), packed["bits"].to_numpy(np.int64)))

    def pieces(batches):
        words, bits = shared.value
        table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        table[words] = bits.view(np.uint64)
        for batch in batches:
            for start, data, begins, text, first, last, anchor, key in _anchor_slices(batch.column("text")):
                slot = key >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero(table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                row, low, high, core, piece = _pieces(data, first[hit], last[hit], anchor[hit], PIECES[0])
                text, anchor = text[hit][row], anchor[hit][row]
                rows = batch.select(["doc_id", "text_hash"]).take(pa.array(text + start)).columns
                columns = _place_columns(rows, low - begins[text], high - begins[text], anchor - begins[text])
                yield pa.RecordBatch.from_arrays([*columns, pa.array(core), pa.array(piece)], ["doc_id", "text_hash", "low", "high", "anchor", "core", "piece"])

    return docs.select("doc_id", "text_hash", "text").mapInArrow(pieces, PIECE)


def repeated_strings(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, text_hash, runs): where strings of LENGTH bytes start that also start elsewhere.

    docs has doc_id, text and text_hash; folder takes intermediate tables.
    """
    spark = docs.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    place, own = ["doc_id", "text_hash", "low", "high"], ["core", "piece"]
    pieces, found = _anchored_pieces(docs), []
    for turn, size in enumerate(PIECES):
        one = F.min(F.struct(*place, "anchor")).alias("one")
        distinct = written(pieces.groupBy(*own).agg(F.count(F.lit(1)).alias("copies"), one), f"pieces-{turn}")
        found.append(pieces.join(distinct.filter("copies > 1").select(*own), own, "left_semi").select(*place))
        if size == 1:
            break  # a piece is its core
        variety = distinct.groupBy("core").agg(F.count(F.lit(1)).alias("variety")).filter("variety > 1")
        wanted = distinct.join(variety, "core").select("one.*", "core", "variety")
        wanted = wanted.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_list(F.struct("low", "high", "anchor", "core", "variety")).alias("wanted"))
        texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).select("doc_id", "text_hash", "text", "wanted")
        mixed = written(texts.mapInArrow(_fetch, f"{PLACE}, anchor int, core long, variety long, content binary"), f"mixed-{turn}")
        indexed = mixed.filter(F.col("variety") <= INDEXED_PIECES).select("core", *place[:3], "content")
        found.append(indexed.repartition("core").sortWithinPartitions("core").mapInArrow(_index, PLACE))
        large = mixed.filter(F.col("variety") > INDEXED_PIECES)
        if large.isEmpty():
            break
        pieces = large.mapInArrow(_finer(PIECES[turn + 1]), PIECE)
    runs = found[0]
    for more in found[1:]:
        runs = runs.unionByName(more)
    return runs.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("low", "high")).alias("runs"))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept, the bytes that stay.

    Every byte goes that is covered by a string of LENGTH bytes which also starts elsewhere, in
    the same text or another one, wherever both are. A null text counts as empty. Rows that
    repeat a document are copies like any other.
    """
    folder = scratch_path(docs.sparkSession, "repeated-bytes")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    marks = repeated_strings(docs, folder).withColumnRenamed("doc_id", "id").withColumnRenamed("text_hash", "hash")
    joined = docs.join(marks, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select("doc_id", "text", "runs")

    def remove(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows, runs = [], batch.column("runs")
            number = runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            low, high = (runs.flatten().field(c).to_numpy() for c in ("low", "high"))
            bounds = np.concatenate(([0], np.cumsum(number)))
            for i, n in enumerate(number):
                text = data[offsets[i] : offsets[i + 1]]
                if not n:
                    kept = text.tobytes()
                    rows.append((len(text), 0, 0, hashlib.sha256(kept).hexdigest(), kept))
                    continue
                own = slice(bounds[i], bounds[i + 1])
                edges = np.bincount(low[own], minlength=len(text) + 1) - np.bincount(high[own] + LENGTH, minlength=len(text) + 1)
                covered = np.cumsum(edges)[:-1] > 0
                spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
                kept = text[~covered].tobytes()
                rows.append((len(text), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur more than once.

    kept_text is what stays; bytes of characters that were cut in two show as replacement characters.
    """
    kept = remove_repeated_bytes(read_table(spark, base_dir, "documents"))
    return kept.withColumn("kept_text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
