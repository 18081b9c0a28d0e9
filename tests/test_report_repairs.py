"""Restored postal codes and repeated reports against plain loops over the conformed rows."""

import os

import pytest
from loomstar.operators.postal_codes import SITE, shortened_codes
from loomstar.sources.tables import read_table


def _location(row, country):
    texts = [row[c] or "" for c in ("address", "city", "state", country, "region", "postal_code")]
    address, city, state, land, region, code = (t.strip(" ") for t in texts)
    return (address.lower(), city.split("/")[0].strip(" ").upper(), state.lower(), land.upper(), region.upper()), code


def test_codes_of_other_sites_and_with_letters_stay(spark):
    # Made-up addresses.
    fields = "source_id string, address string, city string, state string, postal_code string, country_region string, region string"
    site = lambda source, code, city="Lyon": (source, "1 Rue A", city, "ARA", code, "France", "Europe")
    rows = [site("a", "1234"), site("a", " 1234 "), site("b", "1234", "lyon / b"), site("b", "01234"), site("b", "001234", "Nice"), site("c", "0A1"), site("c", "A1"), site("c", "0"), site("c", "00"), site("c", None)]
    stored = spark.createDataFrame([("1 rue a", "LYON", "ara", "0001234", "FRANCE", "EUROPE")], ", ".join(f"{c} string" for c in ("address", "city", "state", "postal_code", "country", "region")))
    found = {tuple(r)[len(SITE):] for r in shortened_codes(spark.createDataFrame(rows, fields), stored).collect()}
    assert found == {("1234", "0001234", 3, 2), ("01234", "0001234", 1, 1), ("0", "00", 1, 1)}
