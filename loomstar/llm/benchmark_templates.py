"""Benchmark questions in training text, also with other numbers, names or units.

Texts are reduced to templates: a number, a name or a unit becomes a placeholder of its type.
Windows of five template words are matched by hash with those of the benchmark. Along an
alignment, the slots behind the placeholders must be consistent: what was one value in the
question is one value in the document, and different values stay different. Windows with a slot
that breaks this don't count.

What stands before a question can change the template of its first word, and with it one window.
Questions with too few windows to spare one are also looked up word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.text_arrays import LOWER_VALUES, mix, prefix_hashes, ragged, range_hashes, slices, text_bytes, words
from loomstar.sources.tables import read_table

#: Words in a window, and the share of a question's windows that makes a document contaminated.
WINDOW = 5
MIN_SHARE = 0.8

#: Windows need this many words that aren't placeholders.
MIN_PLAIN = 3

#: With fewer windows than this, a question can't lose one and still reach MIN_SHARE.
ENOUGH_WINDOWS = 5

#: Benchmark texts are matched in blocks of at most this many bytes, which tasks hold in memory.
BLOCK_BYTES = 32 << 20

#: Measures that may follow a number.
UNITS = """
% percent cm m km mm inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ton tons lb lbs
pound pounds ounce ounces l ml litre litres liter liters gallon gallons s second seconds minute minutes hour hours day days
week weeks month months year years dollar dollars cent cents euro euros degree degrees mph kmh watt watts volt volts
""".split()

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), ord("%"), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_STOP = np.zeros(256, bool)
_STOP[[*b".!?:;"]] = True
_NUMBER, _NAME, _UNIT = np.uint64(11), np.uint64(13), np.uint64(17)


@cache
def _unit_values() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return words(data, np.array([0, len(data)]), lower=True).hash


def _most_frequent(line: np.ndarray, value: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which rows have a higher count than all others with their line and value. On a tie none has."""
    order = np.lexsort((-count, value, line))
    line, value, count = line[order], value[order], count[order]
    again = np.zeros(len(order) + 1, bool)
    again[1:-1] = (line[1:] == line[:-1]) & (value[1:] == value[:-1])
    tie = np.zeros(len(order), bool)
    tie[:-1] = again[1:-1] & (count[1:] == count[:-1])
    best = np.zeros(len(order), bool)
    best[order] = ~again[:-1] & ~tie
    return best


class Templates:
    """Template words and windows of a slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        found = words(data, offsets, lower=True)
        # Trim each word to what lies between its first and last letter or digit.
        inside = np.flatnonzero(_LETTER[data])
        low = np.searchsorted(inside, found.start)
        high = np.searchsorted(inside, found.end) - 1
        real = high >= low
        start, end = inside[low[real]], inside[high[real]] + 1
        self.text = found.text[real]
        self.value = range_hashes(prefix_hashes(data, LOWER_VALUES), start, end)
        # All words as they are, with signs such as + between them.
        self.literal_text, self.literal, self.real = found.text, found.hash.copy(), real
        self.literal[real] = self.value
        self.literal_sums = prefix_hashes(np.arange(len(real)), self.literal)
        number = _DIGIT[data[start]]
        same_text = np.zeros(len(start), bool)
        same_text[1:] = self.text[1:] == self.text[:-1]
        inner, after_number = same_text.copy(), same_text.copy()
        inner[1:] &= ~_STOP[data[found.end[real][:-1] - 1]]
        after_number[1:] &= number[:-1]
        name = _CAPITAL[data[start]] & inner
        unit = after_number & np.isin(self.value, _unit_values())
        self.slot = number | name | unit
        self.word = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], self.value)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of each window with enough plain words inside one text."""
        count = len(self.word) - WINDOW + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total, plain = np.zeros(count, np.uint64), np.zeros(count, np.int8)
        for i in range(WINDOW):
            total = total * np.uint64(0xD6E8FEB86659FD93) + self.word[i : i + count]
            plain += ~self.slot[i : i + count]
        first = np.flatnonzero((self.text[:count] == self.text[WINDOW - 1 :]) & (plain >= MIN_PLAIN))
        return first, mix(total[first])


class Questions:
    """The windows of benchmark texts, ordered by hash, with the words to compare slots."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        self.ids = np.array(ids, np.int64)
        self.templates = Templates(data[offsets[0] : offsets[-1]], offsets - offsets[0])
        first, hashes = self.templates.windows()
        order = np.argsort(hashes, kind="stable")
        self.first, self.hash = first[order], hashes[order]
        self.size = np.bincount(self.templates.text[first], minlength=len(ids))
        # Questions to look up word for word: (question, words, hash of all) by the hash of their first words.
        whole = self.templates
        place = np.flatnonzero(whole.real)
        question, head = np.unique(whole.literal_text[place], return_index=True)
        low, high = place[head], place[np.concatenate((head[1:], [len(place)])) - 1] + 1 if len(place) else place
        few = self.size[question] < ENOUGH_WINDOWS
        question, low, high = question[few], low[few], high[few]
        self.literal = {}
        for length in range(1, WINDOW + 1):
            own = np.flatnonzero(np.minimum(high - low, WINDOW) == length)
            if len(own):
                keys = range_hashes(whole.literal_sums, low[own], low[own] + length)
                own, keys = own[np.argsort(keys)], np.sort(keys)
                self.literal[length] = keys, question[own], high[own] - low[own], range_hashes(whole.literal_sums, low[own], high[own])

    def find(self, texts: Templates) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, question, share of the question found), for shares from MIN_SHARE."""
        copies = self._find_copies(texts)
        text, question, share = self._find_templates(texts)
        if not len(copies[0]):
            return text, question, share
        text, question = np.concatenate((copies[0], text)), np.concatenate((copies[1], question))
        _, first = np.unique(np.stack((text, question)), axis=1, return_index=True)
        return text[first], question[first], np.concatenate((np.ones(len(copies[0])), share))[first]

    def _find_copies(self, texts: Templates) -> tuple[np.ndarray, np.ndarray]:
        """(text, question) where all words of a question with few windows stand in a text."""
        sums, count = texts.literal_sums, len(texts.literal)
        found = [(np.zeros(0, np.int64),) * 2]
        for length, (keys, question, size, whole) in self.literal.items():
            start = np.arange(max(count - length + 1, 0))
            hashes = range_hashes(sums, start, start + length)
            low = np.searchsorted(keys, hashes)
            start = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == hashes)
            number = np.searchsorted(keys, hashes[start], "right") - low[start]
            entry, start = ragged(low[start], number), np.repeat(start, number)
            inside = start + size[entry] <= count
            entry, start = entry[inside], start[inside]
            end = start + size[entry]
            same = (texts.literal_text[start] == texts.literal_text[end - 1]) & (range_hashes(sums, start, end) == whole[entry])
            found.append((texts.literal_text[start[same]], question[entry[same]]))
        text, question = (np.concatenate(part) for part in zip(*found, strict=True))
        return text, question

    def _find_templates(self, texts: Templates) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, question, share of the question's windows found), for shares from MIN_SHARE."""
        first, hashes = texts.windows()
        low = np.searchsorted(self.hash, hashes, "left")
        hit = np.flatnonzero(self.hash[np.minimum(low, len(self.hash) - 1)] == hashes) if len(self.hash) else low[:0]
        number = np.searchsorted(self.hash, hashes[hit], "right") - low[hit]
        here, there = np.repeat(first[hit], number), self.first[ragged(low[hit], number)]
        if not len(here):
            return here, here, np.zeros(0)
        # Windows on one alignment of a text and a question must agree about the slots.
        shift = here - there  # differs between questions and between texts, as word numbers run on
        _, line = np.unique(np.stack((texts.text[here], self.templates.text[there], shift)), axis=1, return_inverse=True)
        inner = np.arange(WINDOW)
        mine, theirs = (here[:, None] + inner).ravel(), (there[:, None] + inner).ravel()
        slot = np.flatnonzero(texts.slot[mine])
        mine, theirs, window = mine[slot], theirs[slot], slot // WINDOW
        own_line = line[window].astype(np.uint64)
        pairs, pair = np.unique(np.stack((own_line, self.templates.value[theirs], texts.value[mine])), axis=1, return_inverse=True)
        # Neighbouring windows share slots; each slot of an alignment counts once.
        _, once = np.unique(np.stack((own_line, mine.astype(np.uint64))), axis=1, return_index=True)
        count = np.bincount(pair[once], minlength=pairs.shape[1])
        usual = _most_frequent(pairs[0], pairs[1], count) & _most_frequent(pairs[0], pairs[2], count)
        good = np.ones(len(here), bool)
        good[window[~usual[pair]]] = False
        found = np.unique(np.stack((texts.text[here[good]], there[good])), axis=1)
        both, count = np.unique(np.stack((found[0], self.templates.text[found[1]])), axis=1, return_counts=True)
        share = count / self.size[both[1]]
        enough = share >= MIN_SHARE
        return both[0][enough], both[1][enough], share[enough]


def question_blocks(benchmark: DataFrame) -> Iterator:
    """Broadcast blocks of the benchmark, each of a size that tasks can hold. Null texts have no windows."""
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null and text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Questions([r["item_id"] for r in rows], [r["text"] for r in rows]))


def _search(column: pa.Array, questions: Questions) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        text, question, share = questions.find(Templates(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]))
        yield text + first, question, share


def find_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share) for every text that holds a question, as it is or re-parameterised.

    A question with hardly any words besides numbers, names and units, or of fewer than WINDOW
    words, is only found as it is. One without any letter or digit is not looked for. Null and
    empty texts hold none.
    """
    names, schema = ["doc_id", "item_id", "share"], "doc_id long, item_id long, share double"
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in question_blocks(benchmark):

        def search(batches, shared=shared):
            for batch in batches:
                for text, question, share in _search(batch.column("text"), shared.value):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(text)), pa.array(shared.value.ids[question]), pa.array(share)], names
                    )

        found = found.unionByName(docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(search, schema))
    return found


def without_questions(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of docs whose text holds no question of the benchmark."""
    for shared in question_blocks(benchmark):

        def keep(batches, shared=shared):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for text, _, _ in _search(batch.column(text_col), shared.value):
                    clean[text] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question and how much of it."""
    return find_questions(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
