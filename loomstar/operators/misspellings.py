"""Pairs of names within a few edits of each other, without comparing every name with every other.

Two names within k edits become equal when at most k characters are deleted from each. So each name
is listed under everything that is left of it after up to k deletions, and only names that meet
under one such key are compared. Unlike shared words or endings, which half of all company names
have, these keys are shared by few. Long names would have too many: they are listed under their
k + 1 pieces instead, as k edits leave at least one piece whole.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.functions.text import nonblank_sql
from loomstar.operators.canonical import DEFAULT_RULES

#: Names longer than this are listed by pieces.
LONG_NAME = 100


_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=4 * LONG_NAME)
def _deletions(length: int, count: int) -> np.ndarray:
    """Every choice of count places in a name, between the places before its start and after its end."""
    return np.array([(-1, *places, length) for places in combinations(range(length), count)], np.int64)


def _shortened_hashes(name: str, edits: int) -> np.ndarray:
    """Hashes of name and of all that is left after up to edits deletions.

    A hash is the sum of each letter's number times a power of _BASE that tells its place, so what
    follows a deletion only has to be divided by _BASE once more.
    """
    letters = np.frombuffer(name.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    letters = letters * np.uint64(0x9E3779B97F4A7C15)
    letters ^= letters >> np.uint64(29)
    places = np.cumprod(np.full(len(letters), _BASE, np.uint64), dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters * places, dtype=np.uint64)))
    found = []
    for count in range(min(edits, len(letters)) + 1):
        bounds = _deletions(len(letters), count)
        parts = sums[bounds[:, 1:]] - sums[bounds[:, :-1] + 1]
        found.append((parts * np.array([pow(_BASE, -i, 2**64) for i in range(count + 1)], np.uint64)).sum(axis=1, dtype=np.uint64))
    return np.unique(np.concatenate(found)).view(np.int64)


def _shortened(name: Column, edits: int) -> Column:
    hashes = F.pandas_udf(lambda names: names.map(lambda n: _shortened_hashes(n, edits), na_action="ignore"), "array<bigint>")
    return hashes(name)


def _pieces(name: Column, edits: int, shifted: bool) -> Column:
    """Hashes of the pieces of name; shifted: of whatever could be a piece of a name within reach."""
    spread = F.sequence(F.lit(-edits), F.lit(edits)) if shifted else F.array(F.lit(0))
    numbers = F.sequence(F.lit(0), F.lit(edits))

    def of_length(size: Column) -> Column:
        start = lambda i: F.floor(size * i / (edits + 1)).cast("int")

        def piece(i: Column) -> Column:
            places = F.filter(F.transform(spread, lambda by: start(i) + by), lambda at: at >= 0)
            return F.transform(places, lambda at: F.xxhash64(size, i, F.substring(name, at + 1, start(i + 1) - start(i))))

        return F.flatten(F.transform(numbers, piece))

    return F.array_distinct(F.flatten(F.transform(spread, lambda by: of_length(F.length(name) + by))))


def _keyed(names: DataFrame, side: str, edits: int, shifted: bool) -> DataFrame:
    """The keys of each name, which its hash stands for, as a name has hundreds of them."""
    name, length = F.col("name"), F.length("name")
    # Names about as long as the limit are listed both ways, so that a pair across it meets.
    short = names.filter(length <= LONG_NAME + edits).select(F.xxhash64(name).alias(side), F.explode(_shortened(name, edits)).alias("key"))
    long = names.filter(length > LONG_NAME).select(F.xxhash64(name).alias(side), F.explode(_pieces(name, edits, shifted)).alias("key"))
    return short.unionByName(long)


def close_names(left: DataFrame, right: DataFrame, edits: int) -> DataFrame:
    """left, right and distance of every pair of names within edits insertions, deletions or replacements
    of single code points. Both inputs have distinct names in column name."""
    # Size estimates don't count the keys of a name, so they must not lead to a broadcast of all keys.
    met = _keyed(left, "_left", edits, True).join(_keyed(right, "_right", edits, False).hint("merge"), "key").select("_left", "_right").distinct()
    named = lambda names, side: names.select(F.xxhash64("name").alias(f"_{side}"), F.col("name").alias(side))
    pairs = met.join(named(left, "left"), "_left").join(named(right, "right"), "_right").select("left", "right")
    return pairs.withColumn("distance", F.levenshtein("left", "right")).filter(F.col("distance") <= edits)


def suspect_new_factories(staging: DataFrame, dim_factory: DataFrame, max_distance: int = 2) -> DataFrame:
    """Staged factory names that no stored factory has, beside the stored names they nearly equal."""
    name = DEFAULT_RULES.apply("factory_name", F.col("factory_name")).alias("name")
    names = lambda df, measure: df.filter(nonblank_sql("factory_name")).groupBy(name).agg(measure)
    stored = names(dim_factory, F.min("factory_id").alias("factory_id"))
    new = names(staging, F.count(F.lit(1)).alias("staged_rows")).join(stored, "name", "left_anti")
    pairs = close_names(new.select("name"), stored.select("name"), max_distance)
    return (
        pairs.join(new.withColumnRenamed("name", "left"), "left")
        .join(stored.withColumnRenamed("name", "right"), "right")
        .select(F.col("left").alias("staged_name"), F.col("right").alias("stored_name"), "factory_id", "distance", "staged_rows")
    )


# DuckDB counts edits in bytes, so white space that takes several stands as one byte each.
_BYTES_SQL = "translate({}, chr(65279) || chr(160) || chr(12288), chr(1) || chr(2) || chr(3))"
_DISTANCE_SQL = f"levenshtein({_BYTES_SQL.format('n.name')}, {_BYTES_SQL.format('s.name')})"

SUSPECT_NEW_FACTORIES_SQL = f"""
WITH stored AS (
  SELECT upper(trim(factory_name, ' ')) AS name, min(factory_id) AS factory_id FROM dim_factory
  WHERE trim(factory_name, ' ') <> '' GROUP BY 1
), staged AS (
  SELECT upper(trim(factory_name, ' ')) AS name, count(*) AS staged_rows FROM staging_imap
  WHERE trim(factory_name, ' ') <> '' GROUP BY 1
)
SELECT n.name AS staged_name, s.name AS stored_name, s.factory_id,
  CAST({_DISTANCE_SQL} AS INTEGER) AS distance, n.staged_rows
FROM staged n JOIN stored s ON abs(length(n.name) - length(s.name)) <= 2 AND {_DISTANCE_SQL} <= 2
WHERE n.name NOT IN (SELECT name FROM stored)
"""
