"""Salted lookup joins against the plain join, with salting forced by a low hot-key threshold."""

import pytest
from pyspark.sql import functions as F

from clinspark.operators.joins import broadcast_if_small, salted_lookup_join


@pytest.fixture(scope="module")
def sides(spark):
    big = spark.range(0, 4000).select(
        F.col("id").alias("pos"),
        F.when(F.col("id") % 2 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 40).cast("string"))
        .alias("k"),
        (F.col("id") % 3).alias("j"),
    )
    lookup = spark.createDataFrame(
        [("hot", 0, "H0"), ("hot", 1, "H1"), ("1", 1, "one"), ("3", 0, "three"), (None, 0, "null"), ("absent", 2, "x")],
        "k string, j long, label string",
    )
    return big, lookup


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_rows", [10, 100_000])
def test_salted_join_equals_plain_join(spark, sides, how, hot_rows):
    big, lookup = sides
    want = sorted(big.join(lookup, ["k", "j"], how).select("pos", "k", "j", "label").collect())
    got = salted_lookup_join(big.repartition(5), lookup, ["k", "j"], spread="pos", how=how, hot_rows=hot_rows, fanout=8)
    assert sorted(got.select("pos", "k", "j", "label").collect()) == want


def test_many_hot_keys_fall_back_to_plain_join(spark, sides):
    big, lookup = sides
    got = salted_lookup_join(big, lookup, ["k", "j"], spread="pos", hot_rows=1, max_hot_keys=2)
    assert sorted(got.select("pos", "label").collect()) == sorted(big.join(lookup, ["k", "j"]).select("pos", "label").collect())


def test_broadcast_only_below_the_row_bound(spark):
    small = spark.range(10)
    assert "broadcast" in broadcast_if_small(small, 10).join(spark.range(5), "id")._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_small(small, 9).join(spark.range(5), "id")._jdf.queryExecution().analyzed().toString().lower()
