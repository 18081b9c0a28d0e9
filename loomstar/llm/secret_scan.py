"""Secrets in texts: fixed patterns, and strings that look random to a character model.

Two Markov models give the chance of each character after the one before it, one for secrets and
one for ordinary words and identifiers. A long string is reported if the mean log-likelihood ratio
of its characters is above a limit that hardly any ordinary string reaches. The models are learned
from labelled strings. Scanning and learning are built-in Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.session import cut_lineage
from loomstar.sources.tables import read_table

_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_SHORTEST_ASSIGNED = 12

#: Fixed patterns in the order in which spans that begin together are listed. Access keys and
#: hexadecimal strings shorter than the counts given here don't count.
PATTERNS = {"assign": _ASSIGNED, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
RANDOM = "random"

#: Characters that secrets consist of. Strings of at least 16 of them, digits and letters among them,
#: are judged by the models.
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_.=-"
_CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
_ORDINARY = r"[A-Za-z0-9+/_.=-]{6,}"
_STATES = len(ALPHABET) + 1

#: Documents from which strings are taken to learn from.
MAX_DOCUMENTS = 5_000

_MARK, _OTHER = "\x01", "\x02"


def _pieces(text: Column, pattern: str) -> Column:
    """text cut at the matches of pattern: what precedes the first, the first, what follows it, and so on."""
    free = F.translate(text, _MARK, _OTHER)  # no pattern takes either character
    return F.split(F.regexp_replace(free, pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)


def _counts(kind: str, match: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_extract(match, _ASSIGNED, 1)) >= _SHORTEST_ASSIGNED
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, wanted=None) -> Column:
    """start, order, end, kind and value of each match that counts; places in code points, end exclusive."""
    wanted = wanted or (lambda match: _counts(kind, match))
    order = F.lit([*PATTERNS, RANDOM].index(kind))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")

    def step(so_far: Column, piece: Column) -> Column:
        end = so_far["end"] + F.length(piece["text"])
        span = F.struct(so_far["end"].alias("start"), order.alias("order"), end.alias("end"), F.lit(kind).alias("kind"), piece["text"].alias("value"))
        found = F.when(piece["match"] & wanted(piece["text"]), F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"])
        return F.struct(end.alias("end"), found.alias("found"))

    pieces = F.transform(_pieces(text, pattern), lambda t, i: F.struct(t.alias("text"), (i % 2 == 1).alias("match")))
    return F.aggregate(pieces, F.struct(F.lit(0).alias("end"), none.alias("found")), step, lambda s: s["found"])


def pattern_spans(text: Column) -> Column:
    """The spans that the fixed patterns find, in order. Matches of one pattern don't overlap; those of two may."""
    return F.array_sort(F.concat(*[_spans(text, kind, pattern) for kind, pattern in PATTERNS.items()]))


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratios of secrets to ordinary strings, for each character and the one before it."""

    ratios: list[float]
    limit: float

    def score(self, string: Column) -> Column:
        """The mean ratio over the characters of string; above 0 it is more like a secret."""
        table = F.split(F.lit(",".join(f"{r:.5f}" for r in self.ratios)), ",").cast("array<double>")
        states = F.transform(F.split(string, ""), lambda c: F.when(c != "", F.instr(F.lit(ALPHABET), c)).otherwise(0))

        def step(so_far: Column, state: Column) -> Column:
            return F.struct(state.alias("last"), (so_far["total"] + F.get(table, so_far["last"] * _STATES + state)).alias("total"))

        begin = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
        return F.aggregate(states, begin, step, lambda s: s["total"]) / F.greatest(F.length(string), F.lit(1))

    def is_random(self, string: Column) -> Column:
        mixed = string.rlike("[0-9]") & string.rlike("[A-Za-z]")
        return F.when(mixed, self.score(string) > self.limit).otherwise(False)


def learn_models(labelled: DataFrame, weight: float = 0.5, ordinary_below: float = 0.999) -> CharacterModels:
    """Models from labelled(value, is_secret). Equal strings count once.

    Every pair of characters counts weight times beforehand, so a class without any sample counts
    as evenly random. The limit is what the share ordinary_below of the ordinary strings long enough to
    be judged stays under, and at least 0.
    """
    strings = cut_lineage(labelled.select("value", "is_secret").dropna().distinct())
    states = F.transform(F.split("value", ""), lambda c: F.when(c != "", F.instr(F.lit(ALPHABET), c)).otherwise(0))
    known = strings.select("is_secret", F.filter(states, lambda s: s > 0).alias("states"))
    pairs = F.transform("states", lambda s, i: F.when(i == 0, 0).otherwise(F.get("states", i - 1)) * _STATES + s)
    counted = known.select("is_secret", F.explode(pairs).alias("pair")).groupBy("is_secret", "pair").count()
    counts = {True: [weight] * _STATES**2, False: [weight] * _STATES**2}
    for row in counted.collect():  # at most two for each pair of characters
        counts[row["is_secret"]][row["pair"]] += row["count"]

    def logs(of: list[float]) -> list[float]:
        return [math.log(c / sum(of[i - i % _STATES : i - i % _STATES + _STATES])) for i, c in enumerate(of)]

    ratios = [a - b for a, b in zip(logs(counts[True]), logs(counts[False]), strict=True)]
    models = CharacterModels(ratios, 0.0)
    judged = strings.filter(~F.col("is_secret") & F.col("value").rlike(f"^{_CANDIDATE}$"))
    limit = judged.agg(F.percentile_approx(models.score(F.col("value")), ordinary_below, 10_000)).first()[0]
    return CharacterModels(ratios, max(0.0, limit or 0.0))


def labelled_strings(docs: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """value and is_secret: what the fixed patterns find in docs, and the words and identifiers besides.

    Beyond max_documents documents, a sample by a hash of the text stands for all of them.
    """
    count = docs.count()
    texts = docs.select("text").dropna()
    if count > max_documents:
        texts = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_documents / count))
    secret = texts.select(F.explode(pattern_spans(F.col("text"))).alias("span")).select(
        F.when(F.col("span.kind") == "assign", F.regexp_extract("span.value", _ASSIGNED, 1)).otherwise(F.col("span.value")).alias("value"),
        F.lit(True).alias("is_secret"),
    )
    rest = F.col("text")
    for pattern in PATTERNS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    ordinary = texts.select(F.explode(F.regexp_extract_all(rest, F.lit(_ORDINARY), F.lit(0))).alias("value"), F.lit(False).alias("is_secret"))
    return secret.unionByName(ordinary)


def find_secrets(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """Per row: doc_id and secrets, the spans found in its text, by start and then kind.

    A span has start and end (code points, end exclusive), kind and value. Strings that look random
    are of kind random and are listed only where no fixed pattern matches. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", pattern_spans(text).alias("fixed"), _spans(text, RANDOM, _CANDIDATE, models.is_random).alias("random"))
    apart = F.filter("random", lambda r: ~F.exists("fixed", lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"])))
    return found.select("doc_id", F.array_sort(F.concat("fixed", apart)).alias("secrets"))


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts by pattern, a digest of the spans of fixed patterns, and all spans as kind:start:end."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, by models learned from the documents themselves."""
    docs = read_table(spark, base_dir, "documents")
    return secret_digests(find_secrets(docs, learn_models(labelled_strings(docs))))
