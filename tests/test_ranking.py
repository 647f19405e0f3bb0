"""Bucketed window helpers against plain windows, with buckets small enough to cut every group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clinspark.operators.chunks import assemble_reports
from clinspark.operators.ranking import previous_within, running_within


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    pos = 0
    for _ in range(3000):
        pos += rnd.choice([1, 1, 2, 9])
        g = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        v = rnd.choice(["x", "y", None])
        data.append((g, pos, v, rnd.choice([0, 1, 1])))
    return spark.createDataFrame(data, "g string, pos long, v string, w long")


@pytest.mark.parametrize("width", [1, 3, 50])
def test_previous_within_matches_lag(spark, rows, width):
    plain = Window.partitionBy("g").orderBy("pos")
    want = rows.select(
        "g", "pos", F.lag("v").over(plain).alias("_prev_v"), (F.row_number().over(plain) > 1).alias("_has_prev")
    ).orderBy("pos").collect()
    got = previous_within(rows.repartition(7), ["g"], ["pos"], ["v"], width=width)
    assert got.select("g", "pos", "_prev_v", "_has_prev").orderBy("pos").collect() == want


@pytest.mark.parametrize("width", [1, 3, 50])
def test_weighted_running_within_matches_running_sum(spark, rows, width):
    plain = Window.partitionBy("g").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("g", "pos", F.sum("w").over(plain).alias("r")).orderBy("pos").collect()
    got = running_within(rows.repartition(5), ["g"], ["pos"], "r", weight=F.col("w"), width=width)
    assert got.select("g", "pos", "r").orderBy("pos").collect() == want


@pytest.mark.parametrize("width", [2, 17, 1 << 16])
def test_runs_of_chunks_by_brute_force(spark, rows, width):
    chunks = rows.select(
        F.when(F.col("pos") % 2 == 0, F.lit("f1")).otherwise(F.lit("f2")).alias("file_name"),
        F.col("g").alias("medipac_mrn"),
        F.col("pos").alias("chunk_no"),
        F.col("v").alias("note_text"),
    )
    want = []
    data = sorted(chunks.collect(), key=lambda r: (r.file_name, r.chunk_no))
    for f in ("f1", "f2"):
        cur = None
        n = 0
        for r in (x for x in data if x.file_name == f):
            if cur is None or cur[0] != r.medipac_mrn:
                if cur is not None:
                    want.append(cur[1])
                n += 1
                cur = (r.medipac_mrn, [f, n, r.medipac_mrn, r.chunk_no, r.chunk_no, 0, ""])
            run = cur[1]
            run[4] = r.chunk_no
            run[5] += 1
            run[6] += r.note_text or ""
        want.append(cur[1])
    got = [list(r) for r in assemble_reports(chunks.repartition(6), width=width).orderBy("file_name", "run_no").collect()]
    assert got == want
