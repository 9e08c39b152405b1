"""Parcel groups against a union-find over the collected current links."""

from __future__ import annotations

from collections import defaultdict

from parcelflow.plans import hedonics as h
from parcelflow.plans import networks
from parcelflow.sources.tables import load_tables


def _components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_trans = defaultdict(set)
    for state, trans, parcel in links:
        by_trans[(state, trans)].add((state, parcel))
    for members in by_trans.values():
        first, *rest = sorted(members)
        find(first)
        for m in rest:
            parent[find(m)] = find(first)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    out = {}
    for nodes in groups.values():
        if len(nodes) >= 2:
            least = min(p for _, p in nodes)
            for state, parcel in nodes:
                out[(state, parcel)] = (least, len(nodes))
    return out


def test_groups_match_union_find(spark, odd):
    tables = load_tables(spark, odd, ["transfer_property"])
    links = [
        (r.state_fips, r.trans_id, r.import_parcel_id)
        for r in h.latest_link(tables).where("import_parcel_id IS NOT NULL").collect()
    ]
    got = {(r.state_fips, r.import_parcel_id): (r.group_id, r.n_parcels) for r in networks.multi_parcel_groups(tables).collect()}
    assert got == _components(links)


def test_chain_spanning_transactions(spark):
    # Parcels 1-2 share a sale, 2-3 another, 3-4 a third: one group of four; 9 stands alone.
    rows = [("06", t, s, 1, p, t * 10 + s) for t, s, p in [(1, 1, 1), (1, 2, 2), (2, 1, 2), (2, 2, 3), (3, 1, 4), (3, 2, 3), (4, 1, 9)]]
    links = spark.createDataFrame(
        rows, "state_fips string, trans_id bigint, property_sequence_number int, load_id bigint, import_parcel_id bigint, line_no bigint"
    )
    got = {r.import_parcel_id: (r.group_id, r.n_parcels) for r in networks.multi_parcel_groups({"transfer_property": links}).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4)}
