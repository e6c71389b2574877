"""Fleet analysis: components, encounters, anchorages, model quality and estimates."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from rows import reports
from vessel_lake.operators.graph import bipartite_components
from vessel_lake.plans import layers, traffic
from vessel_lake.sources import position_reports


def test_components_with_a_hub_and_chains(spark):
    # Made-up links: a hub id sharing many numbers, a long chain, singletons.
    edges = [(1, 100 + k) for k in range(30)] + [(50 + k, 100 + k) for k in range(0, 30, 3)]
    edges += [(200 + k, 1000 + k) for k in range(10)] + [(201 + k, 1000 + k) for k in range(10)]
    nodes = sorted({m for m, _ in edges} | {900, 901})
    e = spark.createDataFrame(edges, "mmsi long, imo long")
    n = spark.createDataFrame([(m,) for m in nodes], "mmsi long")
    got = {r.mmsi: (r.component, r.component_size) for r in bipartite_components(n, e, "mmsi", "imo").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for m, i in edges:
        a, b = find(("m", m)), find(("i", i))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for m in nodes:
        groups[find(("m", m))].append(m)
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    assert got == want


def test_components_of_a_long_chain_are_whole(spark):
    # Made-up links: each id shares a number with the next.
    rnd = random.Random(1)
    ids = rnd.sample(range(10_000), 400)
    links = [(a, k) for k, pair in enumerate(zip(ids, ids[1:])) for a in pair]
    edges = spark.createDataFrame(links, "mmsi long, imo long")
    got = bipartite_components(edges.select("mmsi"), edges, "mmsi", "imo").collect()
    assert {(r.component, r.component_size) for r in got} == {(min(ids), 400)} and len(got) == 400


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 3440.065 * math.asin(math.sqrt(min(1.0, max(0.0, h))))


@pytest.fixture(scope="module")
def silver_mid(spark, sf_mid):
    return layers.silver_from_reports(position_reports(spark, sf_mid)).cache()


def test_estimates_within_bounds(spark, silver_mid):
    exact = {r[0]: r[1] for r in silver_mid.groupBy(F.to_date("timestamp")).agg(F.countDistinct("mmsi")).collect()}
    est = {r.report_date: r.vessels_estimate for r in traffic.approx_daily_distinct_vessels(silver_mid).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    approx = {r.category: r for r in traffic.approx_sog_quantiles_by_category(silver_mid).collect()}
    sog = silver_mid.where(F.col("sog").isNotNull() & (F.col("sog") != 102.3)).select(
        F.col("ship_type"), "sog"
    ).withColumn("category", traffic._category()).collect()
    by_cat = defaultdict(list)
    for r in sog:
        by_cat[r.category].append(r.sog)
    for cat, vals in by_cat.items():
        vals.sort()
        n = len(vals)

        def rank(p):
            return vals[max(1, math.ceil(min(1.0, max(0.0, p)) * n)) - 1]

        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert rank(p - 0.01) <= getattr(approx[cat], name) <= rank(p + 0.01)
        assert approx[cat].samples == n
    hitters = {r.mmsi: r.estimated_reports for r in traffic.approx_heavy_hitter_vessels(silver_mid).collect()}
    counts = {r[0]: r[1] for r in silver_mid.groupBy("mmsi").count().collect()}
    total = sum(counts.values())
    assert 111111111 in hitters
    assert all(counts[m] >= 0.009 * total for m in hitters)
    assert all(m in hitters for m, c in counts.items() if c >= 0.01 * total)
    assert all(abs(hitters[m] - counts[m]) <= 0.001 * total for m in hitters)
