"""Language identification with hyperdimensional profiles.

Every letter of any script has a vector of +1 and -1, drawn by a hash of its code point. Three neighbouring letters are bound into one
vector, by multiplying the letters' vectors after shifting each according to its place, and a
text's profile is the sum over its letter triples. Profiles of the training texts of a language
add up to its prototype; a text gets the language whose prototype has the highest cosine.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.text_arrays import mix, slices, text_bytes
from loomstar.sources.tables import read_table

DIMENSIONS = 512

#: Letter triples that are bound at a time, which bounds the memory for it.
BLOCK = 4_096

UNKNOWN = "und"


@cache
def _small_letters() -> np.ndarray:
    """The small letter of every code point, as a code point; 0 for what is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.int64)
    for code in range(sys.maxunicode + 1):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def letter_vectors(letters: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The vector of each letter; 0, a gap between words, has one as well."""
    parts = -(-dimensions // 64)
    bits = mix((letters[:, None] * parts + np.arange(1, parts + 1)).astype(np.uint64))
    return np.unpackbits(bits.view(np.uint8), axis=1)[:, :dimensions].astype(np.float32) * 2 - 1


@cache
def _latin_triples(dimensions: int) -> np.ndarray:
    """The bound vectors of all triples of gaps and a to z, which are too frequent to bind each time."""
    vectors = letter_vectors(np.concatenate(([0], np.arange(97, 123))), dimensions)
    pairs = np.roll(vectors, 2, axis=1)[:, None] * np.roll(vectors, 1, axis=1)[None]
    return (pairs.reshape(-1, 1, dimensions) * vectors[None]).reshape(-1, dimensions)


def profile(triples: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The sum of the bound vectors of letter triples; whole numbers, so the order doesn't matter."""
    codes, counts = np.unique(triples, return_counts=True)
    places = np.stack((codes >> 42, codes >> 21 & 0x1FFFFF, codes & 0x1FFFFF))
    places = np.where(places > 0, places - 96, 0)
    latin = (places <= 26).all(axis=0)
    table = _latin_triples(dimensions)[np.array([729, 27, 1]) @ places[:, latin]]
    total = (counts[latin].astype(np.float32) @ table).astype(np.float64)
    codes, counts = codes[~latin], counts[~latin]
    for begin in range(0, len(codes), BLOCK):
        own = codes[begin : begin + BLOCK]
        letters, place = np.unique(np.concatenate((own >> 42, own >> 21 & 0x1FFFFF, own & 0x1FFFFF)), return_inverse=True)
        vectors = letter_vectors(letters, dimensions)
        first, second, third = place.reshape(3, -1)
        bound = np.roll(vectors, 2, axis=1)[first]
        bound *= np.roll(vectors, 1, axis=1)[second]
        bound *= vectors[third]
        total += counts[begin : begin + BLOCK].astype(np.float32) @ bound
    return total


def letter_triples(column: pa.Array):
    """For each text in order: the codes of its letter triples, and whether it has a letter."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        part = data[offsets[first] : offsets[last]]
        symbols = _small_letters()[np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)]
        characters = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))
        for begin, end in zip(*(characters[offsets[i : j] - offsets[first]] for i, j in ((first, last), (first + 1, last + 1))), strict=True):
            own = np.concatenate(([0], symbols[begin:end], [0]))
            own = own[1 - int(own[1] > 0) :] if len(own) > 1 else own
            keep = np.ones(len(own), bool)
            keep[1:] = (own[1:] > 0) | (own[:-1] > 0)  # one gap between words
            own = own[keep]
            yield own[:-2] << 42 | own[1:-1] << 21 | own[2:], bool(own.any())


def train_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> tuple[list[str], np.ndarray]:
    """(languages, unit prototypes) from columns text and lang. Rows without lang are left out.

    Tasks add up profiles by language, so what reaches the driver is one vector for each language.
    """

    def add(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, (triples, _) in zip(batch.column("lang").to_pylist(), letter_triples(batch.column("text")), strict=True):
                totals[lang] = totals.get(lang, 0) + profile(triples, dimensions)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * dimensions, pa.string()), pa.array(np.arange(dimensions)), pa.array(total.astype(np.int64))], ["lang", "dimension", "value"]
            )

    added = labelled.select("lang", "text").filter("lang is not null").mapInArrow(add, "lang string, dimension long, value long")
    rows = added.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).toPandas()
    languages = sorted(rows["lang"].unique())
    prototypes = np.zeros((len(languages), dimensions), np.float32)
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        total = np.zeros(dimensions)
        total[own["dimension"].to_numpy()] = own["value"]
        prototypes[i] = total / max(np.linalg.norm(total), 1e-9)
    return languages, prototypes


def predict_languages(docs: DataFrame, languages: list[str], prototypes: np.ndarray, text_col: str = "text") -> DataFrame:
    """docs with lang_pred and score, the cosine with the chosen prototype (0 where it is negative).

    A text without any letter, or null, is "und" with score 0; so is every text if no language
    was learned. Of equal cosines the first language in alphabetical order wins.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*[f"`{c}`" for c in kept]).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches):
        for batch in batches:
            names, scores = [], []
            for triples, has_letter in letter_triples(batch.column(text_col)):
                name, score = UNKNOWN, 0.0
                if has_letter and languages:
                    own = profile(triples, prototypes.shape[1])
                    cosines = prototypes @ own / max(float(np.linalg.norm(own)), 1e-9)
                    best = int(cosines.argmax())
                    name, score = languages[best], min(max(float(cosines[best]), 0.0), 1.0)
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(kept).columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"]
            )

    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document.

    Documents whose id has a CRC-32 with remainder 1 modulo 3 are held out: nothing is learned
    from them, so accuracy can be measured there. A document without id counts as held out.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text", "lang")
    languages, prototypes = train_prototypes(docs.filter("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), languages, prototypes).drop("text")
