"""Secret scans against Python's patterns, and the character models on strings held back from learning.

All credentials here are made up for the tests.
"""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from loomstar.llm import secret_scan

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PLAIN = {"access": (re.compile("AKIA[A-Z0-9]+"), 18), "hex": (re.compile("[0-9a-f]+"), 16)}
HEX = "0123456789abcdef" * 3

ODD = [
    None, "", "\x01 token = abcdefghijkl \x01\x02", "password=token=abcdefghijklmnop", 'secret=password="abcdefghijklmnop"',
    "PassWord : 'abc.def-ghi_j=' and passwd=short, api_key=" + HEX, f"é😀 {HEX}é{HEX} 😀", "AKIAAKIA AKIA" + "A1" * 7 + " xAKIA" + "B" * 13,
    "api_key\n= aaaaaaaaaaaaaaa", "to" + "ken=" * 4000, HEX * 5000, ("token=" + HEX + " ") * 400, "token" + " " * 20_000 + "=" + HEX, "a-" * 30_000,
]


def _plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    for order, (kind, (pattern, shortest)) in enumerate(PLAIN.items(), start=1):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[0]) >= shortest]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def _random_strings(count, seed, letters=string.ascii_letters + string.digits):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(18, 40))) for _ in range(count)]


def _identifiers(count, seed):
    words = "user name file path count index value config max min total row column table read write list cache size time".split()
    draw = random.Random(seed)
    joined = []
    for _ in range(count):
        parts = [draw.choice(words) for _ in range(5)] + [str(draw.randint(1, 99))]
        joined.append(draw.choice(["_".join(parts), "-".join(parts), "".join(map(str.capitalize, parts))]))
    return joined


@pytest.fixture(scope="module")
def models(spark):
    rows = [(s, True) for s in _random_strings(300, 1)] + [(s, False) for s in _identifiers(3000, 2)] + [(None, True), ("x", None)]
    return secret_scan.learn_models(spark.createDataFrame(rows, "value string, is_secret boolean"))


def test_fixed_patterns(spark, models):
    draw = random.Random(4)
    bits = ["token", "Secret", "=", ":", " ", '"', "'", HEX[:13], "AKIA", "Z9" * 5, "é", "a", ".", "\n", "api_key"]
    texts = ODD + ["".join(draw.choice(bits) for _ in range(60)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, secrets int")
    rows = secret_scan.secret_digests(secret_scan.find_secrets(docs, models)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = _plain_spans(texts[row["doc_id"]])
        assert [s for s in row["spans"].split(",") if s and not s.startswith("random")] == expected
        assert row["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s.startswith(k) for s in expected) for k in ("assign", "access", "hex")]


def test_models_tell_strings_held_back(spark, models):
    def share(strings):
        frame = spark.createDataFrame([(s,) for s in strings], "value string")
        return frame.filter(models.is_random(F.col("value"))).count() / len(strings)

    assert share(_random_strings(400, 11)) > 0.97
    assert share(_identifiers(400, 12)) < 0.03
    assert share(["=" * 40, "-" * 40, "12345678901234567890"]) == 0


def test_random_string_is_reported_in_place(spark, models):
    secret = _random_strings(1, 30)[0]
    docs = spark.createDataFrame([(1, f"é see {secret}, or user_name_file_path_count_7")], "doc_id long, text string")
    (row,) = secret_scan.find_secrets(docs, models).collect()
    assert [(s["kind"], s["start"], s["end"], s["value"]) for s in row["secrets"]] == [("random", 6, 6 + len(secret), secret)]


def test_learns_from_documents_or_nothing(spark):
    docs = spark.createDataFrame([(1, f"ordinary words, token={HEX}"), (2, None)], "doc_id long, text string")
    labelled = {(r["value"], r["is_secret"]) for r in secret_scan.labelled_strings(docs).collect()}
    assert labelled == {("ordinary", False), (HEX, True)}
    empty = docs.limit(0)
    models = secret_scan.learn_models(secret_scan.labelled_strings(empty))
    assert models.limit == 0
    assert secret_scan.find_secrets(empty, models).count() == 0
