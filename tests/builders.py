"""Small warehouses and report tables built inside tests. All names and figures are made up."""

from __future__ import annotations

import datetime as dt

from loomstar.sources.tables import SCHEMAS

STAGING_FIELDS = [c.split(" ")[0] for c in SCHEMAS["staging_imap"].split(", ")]


def empty_star(spark):
    return {t: spark.createDataFrame([], SCHEMAS[t]) for t in ["dim_time", "dim_location", "dim_factory", "dim_product", "fact_labor_metrics", "staging_imap"]}


L1 = ("1 Main St", "Hanoi", "HN", "100000", "VIETNAM", "ASIA")
L2 = ("2 Side St", "Hue", "TTH", "530000", "VIETNAM", "ASIA")


def staging_rows(spark, rows):
    """rows: (id, factory, brand, product, location tuple, total, line, pct_female, pct_migrant)."""
    from decimal import Decimal

    out = []
    for sid, fac, brand, prod, loc, total, line, pf, pm in rows:
        address, city, state, postal, country, region = loc
        out.append(
            (sid, fac, "Finished Goods", prod, brand, None, "Group A", address, city, state, postal, country, region,
             total, line, None if pf is None else Decimal(str(pf)), None if pm is None else Decimal(str(pm)))
        )
    return spark.createDataFrame(out, SCHEMAS["staging_imap"])


D1 = dt.date(2025, 12, 1)
D2 = dt.date(2026, 1, 1)
