"""Conforming report rows: loosely named, dirty cells -> the 16 typed staging columns.

Each report row arrives as an array of (header, value) cells in column order; headers differ
per report. A column's value is the first non-blank cell whose header equals one of its
aliases exactly, in alias order; failing that, the same with headers and aliases normalized
(lower-cased, only a-z0-9 kept), where of headers that normalize alike only the last counts, even
if blank. The resolution is a handful of array lambdas per row, so conforming is map-only: of
the largest table only records delivered more than once are shuffled, unless very many are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.functions.numbers import parse_int_cell, parse_percent_cell
from loomstar.functions.text import clean_city, clean_lower, clean_text, clean_upper, is_blank_ws, normalize_header, normalize_header_py
from loomstar.session import cut_lineage

# Header aliases of each staging column, in priority order, exactly as uploads name them.
COLUMN_ALIASES = {
    "factory_name": ["Factory Name", "factory_name", "Factory"],
    "factory_type": ["Factory Type", "factory_type", "Type"],
    "product_type": ["Product Type", "Product Type Type", "product_type", "Product"],
    "brand": ["Brand", "Nike, Inc. Brand(s)", "Brand(s)", "brand"],
    "event": ["Event", "Events", "event"],
    "supplier_group": ["Supplier Group", "supplier_group", "Supplier"],
    "address": ["Address", "address"],
    "city": ["City", "city"],
    "state": ["State", "state"],
    "postal_code": ["Postal Code", "postal_code", "Zip", "ZIP Code"],
    "country_region": ["Country/Region", "Country / Region", "Country Region", "country_region", "Country", "country"],
    "region": ["Region", "region"],
    "total_workers": ["Total Workers", "total_workers", "Workers Total"],
    "line_workers": ["Line Workers", "line_workers", "Workers Line"],
    "pct_female": ["% Female", "% Female Workers", "pct_female", "Female %", "Female"],
    "pct_migrant": ["% Migrant", "% Migrant Workers", "pct_migrant", "Migrant %", "Migrant"],
}
STAGING_COLUMNS = list(COLUMN_ALIASES)
TEXT_COLUMNS = STAGING_COLUMNS[:12]
INT_COLUMNS = ["total_workers", "line_workers"]
PERCENT_COLUMNS = ["pct_female", "pct_migrant"]
NUMERIC_COLUMNS = INT_COLUMNS + PERCENT_COLUMNS

# How each text column is cleaned after resolution.
_TEXT_CLEANERS = {
    "factory_name": clean_text,
    "factory_type": clean_upper,
    "product_type": clean_lower,
    "brand": clean_upper,
    "event": clean_lower,
    "supplier_group": clean_upper,
    "address": clean_lower,
    "city": clean_city,
    "state": clean_lower,
    "postal_code": clean_text,
    "country_region": clean_upper,
    "region": clean_upper,
}


def normalized_aliases(column: str) -> list[str]:
    out = []
    for a in COLUMN_ALIASES[column]:
        n = normalize_header_py(a)
        if n not in out:
            out.append(n)
    return out


def _alias_maps() -> tuple[dict[str, int], dict[str, int], dict[str, int]]:
    """Lookup tables: exact alias -> its rank; exact alias, and normalized alias -> the column and
    the rank of the normalized alias in it, as one number.

    Every alias and every normalized alias belongs to exactly one column, so one lookup per
    cell tags it with the only column it can feed.
    """
    exact_rank, exact_norm, loose = {}, {}, {}
    for idx, (col, aliases) in enumerate(COLUMN_ALIASES.items()):
        norms = normalized_aliases(col)
        for rank, alias in enumerate(aliases, start=1):
            exact_rank[alias] = rank
            exact_norm[alias] = idx * _NORM_RANKS + norms.index(normalize_header_py(alias))
        for rank, norm in enumerate(norms):
            loose[norm] = idx * _NORM_RANKS + rank
    return exact_rank, exact_norm, loose


# More than any column has aliases, so that column and rank fit into one number.
_NORM_RANKS = 16


def _map_literal(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def annotated_cells(cells: Column) -> Column:
    """cells tagged with the normalized alias each matches (na, which tells the column too), its exact
    alias rank (er, 0 if none), its position and whether its value is non-blank; cells feeding no
    column are dropped.

    A header is normalized only when it is not an exact alias, so the common case costs two
    map lookups and no regular expression.
    """
    exact_rank, exact_norm, loose = _alias_maps()
    en, er, ln = _map_literal(exact_norm), _map_literal(exact_rank), _map_literal(loose)
    tagged = F.transform(
        cells,
        lambda c, i: F.struct(
            F.coalesce(F.element_at(er, c["header"]), F.lit(0)).alias("er"),
            F.coalesce(F.element_at(en, c["header"]), F.element_at(ln, normalize_header(c["header"])), F.lit(-1)).alias("na"),
            i.alias("pos"),
            c["value"].alias("v"),
            (~is_blank_ws(c["value"])).alias("ok"),
        ),
    )
    return F.filter(tagged, lambda c: c["na"] >= 0)


def cells_of_column(cells2: Column, column: str) -> Column:
    """The tagged cells whose headers match an alias of column, exactly or after normalizing."""
    first = STAGING_COLUMNS.index(column) * _NORM_RANKS
    return F.filter(cells2, lambda c: (c["na"] >= F.lit(first)) & (c["na"] < F.lit(first + _NORM_RANKS)))


def _exact_nonblank(c: Column) -> Column:
    return (c["er"] > F.lit(0)) & c["ok"]


def resolve_column(cells2: Column, column: str) -> Column:
    """The raw value feeding one staging column, from tagged cells; a blank one if all are blank.

    The exact pick is the non-blank exact cell of lowest alias rank (then position). Failing that,
    each normalized alias in turn offers the last cell that matches it.
    """
    mine = cells_of_column(cells2, column)
    exact = F.array_min(F.filter(mine, _exact_nonblank))["v"]
    first = STAGING_COLUMNS.index(column) * _NORM_RANKS
    aliases = F.array(*[F.lit(first + i) for i in range(len(normalized_aliases(column)))])
    offered = F.transform(aliases, lambda a: F.try_element_at(F.filter(cells2, lambda c: c["na"] == a), F.lit(-1)))
    loose = F.get(F.filter(offered, lambda c: c["ok"]), F.lit(0))["v"]
    return F.coalesce(exact, loose, F.try_element_at(mine, F.lit(-1))["v"])


def resolved_values(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows with one raw (uncleaned) string column per staging column, prefixed raw_, and for number
    columns whether any header matches, prefixed has_."""
    keep = keep if keep is not None else ["source_id", "row_no", "title"]
    annotated = rows.select(*keep, annotated_cells(F.col("cells")).alias("_cells"))
    return annotated.select(
        *keep,
        *[resolve_column(F.col("_cells"), c).alias(f"raw_{c}") for c in STAGING_COLUMNS],
        *[(F.size(cells_of_column(F.col("_cells"), c)) > 0).alias(f"has_{c}") for c in NUMERIC_COLUMNS],
    )


def conform_rows(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Report rows -> keep columns, the 16 typed staging columns and a _num struct per number.

    Of duplicated deliveries of a record (same source_id and row_no, identical by promise) one stays.
    """
    keep = keep if keep is not None else ["source_id", "row_no", "title"]
    key = [c for c in ("source_id", "row_no") if c in keep]
    return _without_copies(rows, key, lambda some: _typed_rows(some, keep)) if key else _typed_rows(rows, keep)


#: Keys of records delivered more than once that are sent to every task.
FEW_COPIES = 500_000


def _without_copies(rows: DataFrame, key: list[str], conform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Conformed rows with one of those that are equal in key.

    Few records are delivered twice as a rule. Then only their keys and rows are shuffled; all others
    are conformed where they are read.
    """
    copied = cut_lineage(rows.groupBy(*key).count().filter("count > 1").select(*[F.col(c).alias(f"_{c}") for c in key]))
    copies = copied.count()
    if copies == 0:
        return conform(rows)
    if copies > FEW_COPIES:
        return conform(rows).dropDuplicates(key)
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    once, more = (rows.join(F.broadcast(copied), same, how) for how in ("left_anti", "left_semi"))
    return conform(once).unionByName(conform(more).dropDuplicates(key))


def _typed_rows(rows: DataFrame, keep: list[str]) -> DataFrame:
    raw = resolved_values(rows, keep)
    parsed = raw.select(
        *keep,
        *[F.col(f"{kind}_{c}") for kind in ("raw", "has") for c in NUMERIC_COLUMNS],
        *[_TEXT_CLEANERS[c](F.col(f"raw_{c}")).alias(c) for c in TEXT_COLUMNS],
        *[parse_int_cell(F.col(f"raw_{c}")).alias(f"_num_{c}") for c in INT_COLUMNS],
        *[parse_percent_cell(F.col(f"raw_{c}")).alias(f"_num_{c}") for c in PERCENT_COLUMNS],
    )
    return parsed.select(
        *keep,
        *TEXT_COLUMNS,
        *[F.col(f"_num_{c}.value").alias(c) for c in NUMERIC_COLUMNS],
        *[F.col(f"_num_{c}") for c in NUMERIC_COLUMNS],
        *[F.col(f"{kind}_{c}") for kind in ("raw", "has") for c in NUMERIC_COLUMNS],
    )


# Character limits the warehouse puts on canonical location and product text.
TEXT_LIMITS = {"address": 255, "city": 100, "state": 100, "country_region": 100, "postal_code": 50, "region": 50}
PRODUCT_LIMIT = 100


def rejected_cells(numbers_only: bool = False) -> Column:
    """The values of a conformed row that the warehouse types reject, as (column_name, reason).

    int_range: a worker count outside int. decimal_range: a percentage of 1000 or more after
    rounding. too_long: canonical location text, in rows whose six location fields are all
    present, or a canonical product type, over its column's limit.
    """
    from loomstar.operators.canonical import DEFAULT_RULES, complete_location

    def check(bad: Column, column: str, reason: str) -> Column:
        return F.when(bad, F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason")))

    checks = [check(F.col(f"_num_{c}.overflow"), c, "int_range") for c in INT_COLUMNS]
    checks += [check(F.col(f"_num_{c}.overflow"), c, "decimal_range") for c in PERCENT_COLUMNS]
    if not numbers_only:
        for c, limit in TEXT_LIMITS.items():
            stored = DEFAULT_RULES.apply("country" if c == "country_region" else c, F.col(c))
            checks.append(check(complete_location() & (F.length(stored) > limit), c, "too_long"))
        product = DEFAULT_RULES.apply("product_type", F.col("product_type"))
        checks.append(check(F.length(product) > PRODUCT_LIMIT, "product_type", "too_long"))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def quarantine(conformed: DataFrame, numbers_only: bool = False) -> DataFrame:
    """(source_id, row_no, column_name, reason) for every value the warehouse types reject."""
    found = conformed.select("source_id", "row_no", F.explode(rejected_cells(numbers_only)).alias("_q"))
    return found.select("source_id", "row_no", "_q.column_name", "_q.reason")


def without_quarantined_sources(conformed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Drop every row of a source that holds any rejected value: a source loads whole or not."""
    bad = quarantined.select("source_id").distinct()
    return conformed.join(bad, "source_id", "left_anti")
