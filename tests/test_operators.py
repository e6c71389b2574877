"""Distributed ordering and sequence operators against direct computation on made-up data.

The made-up data has one hot entity with most of the rows, as the default radio id has.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vessel_lake.operators import (
    grouped_running_total,
    nearest_rank_quantiles,
    running_count,
    running_totals,
    with_last_known,
    with_previous,
    with_row_number,
)


def _events(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        entity = 1 if rnd.random() < 0.6 else rnd.randint(2, 12)
        t = rnd.randint(0, 3 * 86400)
        rows.append((entity, t, rnd.random(), float(rnd.randint(0, 40)) if rnd.random() > 0.05 else None, i))
    df = spark.createDataFrame(rows, "entity long, t long, x double, v double, id long")
    return df.withColumn("ts", F.timestamp_seconds("t")).repartition(5), rows


def test_row_number_matches_global_order(spark):
    df, rows = _events(spark)
    got = {r.id: r.n for r in with_row_number(df, ["entity", "t", "id"], "n", num_partitions=6).collect()}
    want = {r[4]: k for k, r in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[4])))}
    assert got == want


def test_grouped_running_total(spark):
    df, rows = _events(spark)
    got = {r.id: r.cum for r in grouped_running_total(df.withColumn("w", F.lit(2)), ["entity"], ["t", "id"], "w", "cum", 4).collect()}
    want = {}
    for e in {r[0] for r in rows}:
        for k, r in enumerate(sorted((r for r in rows if r[0] == e), key=lambda r: (r[1], r[4])), start=1):
            want[r[4]] = 2 * k
    assert got == want


def test_nearest_rank_quantiles(spark):
    df, rows = _events(spark)
    got = {r.entity: (r.n, r.p50, r.p95) for r in nearest_rank_quantiles(df, ["entity"], "v", {"p50": 0.5, "p95": 0.95}, "n", 4).collect()}
    for e in {r[0] for r in rows}:
        vals = sorted(r[3] for r in rows if r[0] == e and r[3] is not None)
        n = len(vals)
        assert got[e] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.95 * n) - 1])


def test_with_previous_matches_lag(spark):
    df, _ = _events(spark)
    hour = F.date_trunc("hour", "ts")
    got = with_previous(df, ["entity"], ["ts", "id"], ["x"], hour).select("id", "prev_id", "prev_x")
    w = Window.partitionBy("entity").orderBy("ts", "id")
    want = df.select("id", F.lag("id").over(w).alias("prev_id"), F.lag("x").over(w).alias("prev_x"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_count_matches_window(spark):
    df, _ = _events(spark)
    flagged = df.withColumn("flag", F.col("x") > 0.7)
    got = running_count(flagged, ["entity"], "ts", "flag", F.date_trunc("hour", "ts"), "c").select("id", "c")
    w = Window.partitionBy("entity").orderBy("ts").rangeBetween(Window.unboundedPreceding, 0)
    want = flagged.select("id", F.sum(F.col("flag").cast("long")).over(w).alias("c"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_window_and_summary_join_share_a_shuffle(spark):
    rows = spark.createDataFrame([(None, 1, "a"), (None, 2, None), (1, 5, None), (None, 11, None)], "entity long, ts long, x string")
    bucket = F.floor(F.col("ts") / 10)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        for step in (
            with_previous(rows, ["entity"], ["ts"], ["x"], bucket),
            with_last_known(rows, ["entity"], ["ts"], ["x"], bucket),
            running_totals(rows, ["entity"], ["ts"], {"n": F.lit(1)}, bucket),
        ):
            # One for the rows and three for the summary: by bucket, by entity, and by bucket again.
            assert step._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    finally:
        spark.conf.set(threshold, before)
    filled = with_last_known(rows, ["entity"], ["ts"], ["x"], bucket).collect()
    assert {(r.entity, r.ts): r.x for r in filled} == {(None, 1): "a", (None, 2): "a", (None, 11): "a", (1, 5): None}
