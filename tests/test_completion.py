"""Missing keys of staged rows, and monthly series. All names and figures are made up."""

from loomstar.jobs.staging import fill_missing_keys
from loomstar.operators.completion import rows_with_missing_keys
from loomstar.plans.warehouse import WarehouseStore
from tests.builders import L1, L2, empty_star, staging_rows


def test_completed_rows_are_written_back(spark, tmp_path):
    lacking = ("1 main st ", "/B", "HN", None, "vietnam", "")
    staged = staging_rows(spark, [
        (1, "Acme", None, "Apparel", L1, 10, None, None, None),
        (2, "Bolt", None, "Apparel", L2, 20, None, None, None),
        (3, "acme ", None, "", lacking, 30, None, None, None),
        (4, None, None, "apparel", (None,) * 6, 40, None, None, None),
        (5, "Crux", None, None, L1, 50, None, None, None),
        (6, None, None, " ", (None,) * 6, 60, None, None, None),
    ])
    for name, table in (empty_star(spark) | {"staging_imap": staged}).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r["staging_id"]: r for r in fill_missing_keys(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert {i: (r["status"], r["matches"]) for i, r in found.items()} == {3: ("filled", 1), 4: ("ambiguous", 2), 5: ("unknown", 0), 6: ("ambiguous", 2)}
    assert found[3]["city"] == "HANOI" and found[4]["address"] is None and found[5]["factory_name"] == "CRUX"
    now = WarehouseStore(spark, f"{tmp_path}/out").tables()["staging_imap"]
    before, after = ({r["staging_id"]: r.asDict() for r in t.collect()} for t in (staged, now))
    put_in = {"product_type": "apparel", "city": "HANOI", "postal_code": "100000", "region": "ASIA"}
    assert after == before | {3: before[3] | put_in}


def test_grains_are_counted_without_their_texts(spark):
    star = empty_star(spark)
    staged = staging_rows(spark, [(1, "Acme", None, "Apparel", L1, 10, None, None, None), (2, "Acme", None, None, L1, 20, None, None, None)])
    plan = rows_with_missing_keys(staged, star)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
