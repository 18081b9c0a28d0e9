"""Byte-level BPE: text to token ids and back, equal to the usual rank-based encoders.

Merging works on a rank queue. Every adjacent pair of symbols that forms a token waits in the
bucket of that token's rank; a hierarchical bitmap of non-empty buckets gives the lowest rank
by find-first-set on three machine words. Symbols form a linked list, so a merge is a few
assignments, and a bucket entry whose pair has changed since is stale and skipped. The cost
grows with the number of merges, also for a text that is one pre-token of a million letters.

One queue serves many pre-tokens: they stand in one list with gaps that no pair crosses, and
pre-tokens don't affect each other, so each gets the result it would get alone.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from loomstar.llm.text_arrays import prefix_hashes, ragged, range_hashes, slices, text_bytes
from loomstar.sources.tables import read_table

#: How text is split before merging (the pattern that belongs to the 50k vocabulary).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

#: Texts encoded together hold about this many bytes. More of them share more pieces.
GROUP_BYTES = 2 << 20

#: Rows whose bytes are decoded before they leave a task.
DECODED_ROWS = 1000

#: Bytes that surely begin a visible character: no control, and no first byte of a wide space.
_VISIBLE = np.ones(256, bool)
_VISIBLE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class RankQueue:
    """Positions waiting by rank. Bitmaps at three levels mark the ranks that have any."""

    def __init__(self, ranks: int) -> None:
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.first_positions: dict[int, np.ndarray] = {}
        self.low = [0] * ((ranks >> 6) + 1)
        self.middle = [0] * ((ranks >> 12) + 1)
        self.top = 0

    def _mark(self, rank: int) -> None:
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def fill(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Put the first positions into an empty queue, an array for each rank."""
        order = np.argsort(ranks, kind="stable")
        present, first = np.unique(ranks[order], return_index=True)
        for rank, group in zip(present.tolist(), np.split(positions[order], first[1:]), strict=True):
            self.first_positions[rank] = group
            self._mark(rank)

    def push(self, ranks: list[int], positions: list[int]) -> None:
        buckets = self.buckets
        for rank, position in zip(ranks, positions, strict=True):
            bucket = buckets[rank]
            if not bucket:
                self._mark(rank)
            bucket.append(position)

    def first(self) -> int:
        """The lowest rank that has positions, or -1."""
        if not self.top:
            return -1
        i = (self.top & -self.top).bit_length() - 1
        word = self.middle[i]
        i = i << 6 | (word & -word).bit_length() - 1
        word = self.low[i]
        return i << 6 | (word & -word).bit_length() - 1

    def take(self, rank: int) -> np.ndarray:
        """Empty a bucket and return its positions in ascending order, each once."""
        self.low[rank >> 6] &= ~(1 << (rank & 63))
        if not self.low[rank >> 6]:
            self.middle[rank >> 12] &= ~(1 << (rank >> 6 & 63))
            if not self.middle[rank >> 12]:
                self.top &= ~(1 << (rank >> 12))
        positions = np.array(self.buckets[rank], np.int64)
        self.buckets[rank].clear()
        if rank in self.first_positions:
            positions = np.concatenate((self.first_positions.pop(rank), positions))
        if len(positions) > 1:
            positions.sort()
            positions = positions[np.concatenate(([True], positions[1:] != positions[:-1]))]
        return positions


class BytePairCodec:
    """Encodes and decodes with the token ranks of a vocabulary file's content."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> None:
        lines = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (left << 32 | right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        )
        self.pair_keys = np.array([key for key, _ in pairs] + [2**63 - 1], np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs] + [-1], np.int64)
        self.queue = RankQueue(len(self.tokens))
        self.pre_tokens = regex.compile(pattern)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two neighbours form, or -1. A gap (-1) forms none."""
        keys = left << 32 | right
        at = self.pair_keys.searchsorted(keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def merge(self, data: np.ndarray, lengths: np.ndarray, one_each: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(ids, tokens in each) of pre-tokens that stand one after another in data.

        All positions of the lowest rank merge at once, of overlapping ones every other from
        the left. That is the order of merging one by one, unless a merge brings up a still
        lower rank while the same pre-token has more positions in hand. Such pre-tokens are
        rare; they are encoded again with one_each, which merges only the leftmost position of
        a pre-token before it looks for the lowest rank again.
        """
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        begins = np.concatenate(([0], np.cumsum(lengths + 1)))  # a gap follows each pre-token
        part = np.repeat(np.arange(len(lengths)), lengths + 1)
        size = len(part)
        ids = np.full(size + 1, -1, np.int64)
        ids[ragged(begins[:-1], lengths)] = self.single[data]
        following = np.arange(1, size + 2)
        previous = np.arange(-1, size)
        waiting = np.full(size + 1, -1, np.int64)  # the rank under which the pair that begins here waits
        inside = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        waiting[inside] = self._rank_of(ids[inside], ids[inside + 1])
        queue, again = self.queue, set()
        pending = np.flatnonzero(waiting >= 0)
        queue.fill(waiting[pending], pending)
        while (rank := queue.first()) >= 0:
            at = queue.take(rank)
            at = at[waiting[at] == rank]
            if not len(at):
                continue
            if one_each:
                leftmost = np.concatenate(([True], part[at[1:]] != part[at[:-1]]))
                queue.push([rank] * int((~leftmost).sum()), at[~leftmost].tolist())
                at = at[leftmost]
            gone = following[at]
            if len(at) > 1 and (chained := gone[:-1] == at[1:]).any():
                index = np.arange(len(at))
                head = np.maximum.accumulate(np.where(np.concatenate(([True], ~chained)), index, 0))
                alone = (index - head) % 2 == 0
                at, gone = at[alone], gone[alone]
            after = following[gone]
            ids[at], ids[gone] = rank, -2
            waiting[gone] = -1
            following[at] = after
            previous[after] = at
            left = np.concatenate((previous[at], at))
            left = left[left >= 0]
            new = self._rank_of(ids[left], ids[following[left]])
            waiting[left] = new
            formed = new >= 0
            new, left = new[formed], left[formed]
            if not one_each and len(new) and new.min() < rank:
                merged = part[at]
                lower = part[left[new < rank]]
                first = np.searchsorted(merged, lower)
                again.update(lower[np.searchsorted(merged, lower, "right") - first > 1].tolist())
            queue.push(new.tolist(), left.tolist())
        kept = ids >= 0
        ids, counts = ids[kept], np.bincount(part[kept[:-1]], minlength=len(lengths))
        if again:
            redo = np.array(sorted(again))
            begins = np.cumsum(lengths) - lengths
            exact, exact_counts = self.merge(data[ragged(begins[redo], lengths[redo])], lengths[redo], one_each=True)
            # Take every pre-token from the first result or, where encoded again, from the second.
            starts = np.cumsum(counts) - counts
            starts[redo] = len(ids) + np.cumsum(exact_counts) - exact_counts
            counts[redo] = exact_counts
            ids = np.concatenate((ids, exact))[ragged(starts, counts)]
        return ids, counts

    def _split(self, text: str) -> list[int]:
        """Lengths in bytes of the text's pre-tokens."""
        found = self.pre_tokens.findall(text)
        return [len(p) for p in found] if text.isascii() else [len(p.encode()) for p in found]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, tokens in each) of the texts data[offsets[i]:offsets[i + 1]].

        A space before a visible character always begins a pre-token. Texts are cut there, and
        each distinct piece is encoded once.
        """
        starts, ends, hashes, cuts, pieces, counts, known = [], [], [], [], [], [], 0
        for first, last in slices(offsets):
            base = offsets[first]
            part, edges = data[base : offsets[last]], offsets[first : last + 1] - base
            cut = np.zeros(len(part) + 1, bool)
            cut[:-2][(part[:-1] == 0x20) & _VISIBLE[part[1:]]] = True
            cut[edges[1:-1] - 1] = False
            inner = cut.copy()
            cut[edges] = True
            at = np.flatnonzero(cut)
            # Only distinct pieces are kept of each slice, and a number for every piece.
            distinct, sample, piece = np.unique(range_hashes(prefix_hashes(part), at[:-1], at[1:]), return_index=True, return_inverse=True)
            starts.append(at[sample] + base)
            ends.append(at[sample + 1] + base)
            hashes.append(distinct)
            cuts.append(inner[at[sample]])
            pieces.append((piece + known).astype(np.int32))
            counts.append(np.diff(np.searchsorted(at[:-1], edges)))
            known += len(distinct)
        if not starts:
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        start, end, cut = map(np.concatenate, (starts, ends, cuts))
        _, sample, same = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        # Pieces that begin at a cut can stand side by side and be split in one go. Those at the
        # head of a text can't, as they would grow together with the piece before.
        order = np.argsort(~cut[sample], kind="stable")
        same = np.argsort(order)[same]
        sample = sample[order]
        joined = int(cut[sample].sum())
        size = end[sample] - start[sample]
        distinct = data[ragged(start[sample], size)]
        bound = int(size[:joined].sum())
        lengths = self._split(distinct[:bound].tobytes().decode())
        for a, n in zip((np.cumsum(size) - size)[joined:].tolist(), size[joined:].tolist(), strict=True):
            lengths += self._split(distinct[a : a + n].tobytes().decode())
        lengths = np.array(lengths, np.int64)
        ids, tokens = self.merge(distinct, lengths)
        # From pre-tokens to pieces, and from pieces to texts.
        total = np.concatenate(([0], np.cumsum(tokens)))
        begin = total[np.searchsorted(np.cumsum(lengths) - lengths, np.cumsum(size) - size)]
        count = np.diff(np.concatenate((begin, total[-1:])))
        ids, found, tokens = ids.astype(np.int32), [], []
        for piece, number in zip(pieces, counts, strict=True):
            piece = same[piece]
            found.append(ids[ragged(begin[piece], count[piece])])
            tokens.append(np.diff(np.concatenate(([0], np.cumsum(count[piece])))[np.concatenate(([0], np.cumsum(number)))]))
        return np.concatenate(found), np.concatenate(tokens)

    def encode_column(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """encode for groups of a column's texts, in order."""
        data, offsets = text_bytes(column)
        for first, last in slices(offsets, GROUP_BYTES):
            yield self.encode(data, offsets[first : last + 1])

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_codecs: dict[str, BytePairCodec] = {}


def worker_codec(shared) -> BytePairCodec:
    """The worker's codec for a broadcast vocabulary, built once per process."""
    key, vocabulary = shared.value
    if key not in _codecs:
        _codecs[key] = BytePairCodec(vocabulary)
    return _codecs[key]


def share_vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast a vocabulary file (about a megabyte). path defaults to the file in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        content = file.read()
    return spark.sparkContext.broadcast((hashlib.sha1(content).hexdigest(), content))


def encode_documents(docs: DataFrame, vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """docs with ids_col, the token ids of the whole text (a null text has none).

    An existing column of that name is replaced. Every other column passes through.
    """
    kept = [c for c in docs.columns if c != ids_col]
    schema = docs.select(*[f"`{c}`" for c in kept]).schema.add(ids_col, ArrayType(IntegerType()))

    def encode(batches):
        codec = worker_codec(vocabulary)
        for batch in batches:
            done = 0
            for ids, counts in codec.encode_column(batch.column(text_col)):
                rows = batch.slice(done, len(counts)).select(kept)
                done += len(counts)
                ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*kept, ids_col])

    return docs.mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, vocabulary, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """docs with bytes_col, the bytes that the token ids stand for (null ids: none)."""
    kept = [c for c in docs.columns if c != bytes_col]
    schema = docs.select(*[f"`{c}`" for c in kept]).schema.add(bytes_col, "binary")

    def decode(batches):
        codec = worker_codec(vocabulary)
        for batch in batches:
            for first in range(0, len(batch), DECODED_ROWS):
                rows = batch.slice(first, DECODED_ROWS)
                decoded = pa.array((codec.decode(ids.as_py() or ()) for ids in rows.column(ids_col)), pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.select(kept).columns, decoded], [*kept, bytes_col])

    return docs.mapInArrow(decode, schema)


def token_digests(docs: DataFrame, vocabulary) -> DataFrame:
    """Per document: number of tokens, a digest of the ids, and a digest of the decoded bytes.

    Encoding and decoding happen in one pass, so neither ids nor bytes leave the task. A null
    text counts as empty: no tokens. Repeated rows give repeated results.
    """

    def digest(batches):
        codec = worker_codec(vocabulary)
        numbers = [str(i) for i in range(len(codec.tokens))]
        for batch in batches:
            out: list[tuple[int, str, str]] = []
            for flat, counts in codec.encode_column(batch.column("text")):
                for part in np.split(flat, np.cumsum(counts)[:-1]):
                    ids = part.tolist()
                    joined = " ".join(map(numbers.__getitem__, ids)).encode()
                    out.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            counts, ids_sha, text_sha = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(digest, schema)


def tokenize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token digests of every document with the 50k vocabulary in TOKENIZER_DIR."""
    return token_digests(read_table(spark, base_dir, "documents"), share_vocabulary(spark))
