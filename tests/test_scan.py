"""Distributed running aggregates equal plain per-key windows, also for one very hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carrel.operators.scan import PART, Running, running


def test_running_matches_window_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # Key 1 holds most rows; values repeat so ties in value are common.
        key = 1 if i % 10 < 7 else rng.randint(2, 40)
        rows.append((key, i, rng.randint(0, 50), rng.randint(0, 1)))
    df = spark.createDataFrame(rows, "k long, pos long, v long, flag int")
    got = running(df, "k", ["pos"], [Running("mx", "max", F.col("v")),
                                     Running("total", "sum", F.col("flag"), inclusive=True)],
                  partitions=11)
    assert got.select(F.countDistinct(PART)).first()[0] > 1
    hot_parts = got.filter("k = 1").select(F.countDistinct(PART)).first()[0]
    assert hot_parts > 1
    w = Window.partitionBy("k").orderBy("pos")
    want = df.select("k", "pos",
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
                     F.sum("flag").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"))
    g = {(r.k, r.pos): (r.mx, r.total) for r in got.select("k", "pos", "mx", "total").collect()}
    e = {(r.k, r.pos): (r.mx, r.total) for r in want.collect()}
    assert g == e
