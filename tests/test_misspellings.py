"""Close names against a comparison of all pairs. The names are made up for the test."""

import random

from loomstar.operators.misspellings import LONG_NAME, close_names, suspect_new_factories


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _changed(draw, name, edits):
    letters = list(name)
    for _ in range(edits):
        at = draw.randint(0, len(letters))
        letters[at : at + draw.choice([0, 1, 1])] = draw.choice(["", "É", "X", "😀"])
    return "".join(letters)


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(6)
    names = ["", "A", "AB", "ABC", "É", "\t", "A B", "BA"] + ["".join(draw.choice("AB ") for _ in range(draw.randint(1, 7))) for _ in range(60)]
    names += ["".join(draw.choice("ABCDEF") for _ in range(size)) + " GROUP CO., LTD." for size in (5, 20, LONG_NAME - 16, LONG_NAME - 15, 300) for _ in range(3)]
    left, right = sorted({_changed(draw, n, draw.randint(0, 3)) for n in names * 2}), sorted(set(names))
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    for edits in (1, 2):
        expected = {(a, b, d) for a in left for b in right if abs(len(a) - len(b)) <= edits and (d := _distance(a, b)) <= edits}
        got = [tuple(r) for r in close_names(frame(left), frame(right), edits).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
        assert any(len(a) > LONG_NAME + edits for a, _, _ in expected)


def test_the_keys_of_names_are_never_broadcast(spark, tmp_path):
    spark.createDataFrame([("ACME LTD",), ("ACNE LTD",)], "name string").write.parquet(str(tmp_path / "names"))
    names = spark.read.parquet(str(tmp_path / "names"))
    plan = close_names(names, names, 2)._jdf.queryExecution().executedPlan().toString()
    assert any("SortMergeJoin [key" in line for line in plan.splitlines())


def test_suspects_are_new_names_only(spark):
    staged = spark.createDataFrame([(n,) for n in ["Acme Ltd", "acme  ltd ", "ACNE LTD", "acne ltd", "Bolt", " ", None]], "factory_name string")
    stored = spark.createDataFrame([(7, "ACME LTD"), (3, "acme ltd "), (4, "Bolts"), (5, "BOLT"), (6, "")], "factory_id long, factory_name string")
    got = sorted(tuple(r) for r in suspect_new_factories(staged, stored).collect())
    assert got == [("ACME  LTD", "ACME LTD", 3, 1, 1), ("ACNE LTD", "ACME LTD", 3, 1, 2)]
