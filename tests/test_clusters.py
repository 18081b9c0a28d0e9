"""Factory clusters against a plain union-find over every link."""

import os
import re

import pyarrow.parquet as pq

from loomstar.operators.clusters import factory_member_clusters


def _key(loc):
    city = loc["city"].split("/")[0].strip(" ").upper()
    return (loc["address"].strip(" ").lower(), city, loc["state"].strip(" ").lower(), loc["postal_code"].strip(" "),
            loc["country"].strip(" ").upper(), loc["region"].strip(" ").upper())


def test_clusters_match_union_find(spark, sf001):
    def read(t):
        return pq.read_table(os.path.join(sf001, f"{t}.parquet")).to_pylist()

    factories, locations, facts = read("dim_factory"), read("dim_location"), read("fact_labor_metrics")
    parent = {f["factory_id"]: f["factory_id"] for f in factories}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_name = {}
    for f in factories:
        by_name.setdefault(re.sub(r"[^A-Z0-9]", "", f["factory_name"].upper()), []).append(f["factory_id"])
    loc_key = {loc["location_id"]: _key(loc) for loc in locations}
    sg = {f["factory_id"]: f["supplier_group"].strip(" ").upper() for f in factories if f["supplier_group"] is not None}
    by_site = {}
    for fact in facts:
        fid, lid = fact["factory_id"], fact["location_id"]
        if fid in sg and lid in loc_key:
            by_site.setdefault((sg[fid], loc_key[lid]), set()).add(fid)
    for members in list(by_name.values()) + [sorted(m) for m in by_site.values()]:
        for m in members[1:]:
            union(members[0], m)
    roots = {fid: find(fid) for fid in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    want = {fid: (r, sizes[r]) for fid, r in roots.items()}
    df = factory_member_clusters(
        spark.read.parquet(os.path.join(sf001, "dim_factory.parquet")),
        spark.read.parquet(os.path.join(sf001, "dim_location.parquet")),
        spark.read.parquet(os.path.join(sf001, "fact_labor_metrics.parquet")),
    )
    got = {r["factory_id"]: (r["cluster_id"], r["cluster_size"]) for r in df.collect()}
    assert got == want
