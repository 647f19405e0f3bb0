"""Exact ordinals and running totals within groups, safe for hot groups.

``row_number().over(Window.partitionBy(key))`` sends a whole group to one
task. A patient, record number or file that holds a third of all rows would
then bound the job by one core and one executor's memory. The helpers here
compute the same numbers in two levels:

1. each row gets a *bucket*, a value that never decreases along the order
   (by default ``floor(order / width)`` of a numeric position, so a bucket
   holds at most ``width`` rows of a group when positions are unique);
2. a window over ``(group, bucket)`` numbers rows inside the bucket, so no
   window partition is larger than one bucket;
3. totals per ``(group, bucket)`` (taken in the same window partitions) and
   a running sum over the buckets of each group give every bucket its offset;
   that table has one row per bucket, and is joined back on
   ``(group, bucket)``.

Everything is deterministic: re-running a lost task gives the same numbers.
The order columns must be a total order within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16


def _bucket(order: Sequence[str], bucket: Column | None, width: int) -> Column:
    if bucket is not None:
        return bucket
    return F.floor(F.col(order[0]) / F.lit(width)).cast("long")


def running_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str,
    weight: Column | None = None,
    bucket: Column | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out``: the running total of ``weight`` (default 1) within ``keys`` along ``order``, inclusive.

    With weight 1 this is the 1-based row number. With no keys it runs over
    the whole table, still split into buckets.
    """
    keys = list(keys)
    order = list(order)
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    b = df.withColumn("_bk", _bucket(order, bucket, width)).withColumn("_w", w)
    bucket_rows = Window.partitionBy(*keys, "_bk")
    in_bucket = bucket_rows.orderBy(*[F.col(c) for c in order])
    if weight is None:
        local = b.withColumn("_loc", F.row_number().over(in_bucket).cast("long"))
    else:
        local = b.withColumn("_loc", F.sum("_w").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    # Bucket totals come from the same window partitions, so the input is
    # evaluated once and the aggregate below needs no shuffle of its own.
    local = local.withColumn("_bn", F.sum("_w").over(bucket_rows))
    totals = local.groupBy(*keys, "_bk").agg(F.max("_bn").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    names = {k: f"_k{i}" for i, k in enumerate(keys + ["_bk"])}
    offsets = totals.select(
        *[F.col(k).alias(names[k]) for k in keys + ["_bk"]],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
    )
    cond = [F.col(k).eqNullSafe(F.col(names[k])) for k in keys + ["_bk"]]
    joined = local.join(offsets, on=cond, how="inner")
    return joined.select(*df.columns, (F.col("_loc") + F.col("_off")).alias(out))


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "ordinal",
    bucket: Column | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out``: 1-based position of each row within ``keys`` ordered by ``order``."""
    res = running_within(df, keys, order, "_ord_long", bucket=bucket, width=width)
    return res.select(*df.columns, F.col("_ord_long").cast("int").alias(out))


def dense_first_seen(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: str,
    out: str = "slot",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Distinct values per group numbered by first appearance (0-based).

    Pre-aggregates to one row per ``(keys, value)`` with its smallest
    ``order`` before numbering, so the numbering sees distinct values only.
    Two values of one group never share a first position, so the order is
    total.
    """
    firsts = df.groupBy(*keys, value).agg(F.min(order).alias("_first_seen"))
    numbered = number_within(firsts, keys, ["_first_seen"], out="_k", width=width)
    return numbered.select(*keys, value, "_first_seen", (F.col("_k") - 1).alias(out))


def previous_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``_has_prev`` and ``_prev_<c>`` for each of ``cols``: the previous row within ``keys`` along ``order``.

    ``lag`` runs inside buckets; the first row of a bucket takes the last
    row of the nearest earlier bucket of its group, found from one row per
    bucket. No window partition is larger than one bucket.
    """
    keys = list(keys)
    order = list(order)
    b = df.withColumn("_bk", _bucket(order, bucket, width))
    in_bucket = Window.partitionBy(*keys, "_bk").orderBy(*[F.col(c) for c in order])
    local = b.withColumn("_first_in_bk", F.row_number().over(in_bucket) == 1)
    for c in cols:
        local = local.withColumn(f"_lp_{c}", F.lag(c).over(in_bucket))
    last = b.groupBy(*keys, "_bk").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_last"))
    names = {k: f"_k{i}" for i, k in enumerate(keys + ["_bk"])}
    carry = last.select(
        *[F.col(k).alias(names[k]) for k in keys + ["_bk"]],
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bk")).alias("_carry"),
    )
    cond = [F.col(k).eqNullSafe(F.col(names[k])) for k in keys + ["_bk"]]
    joined = local.join(carry, on=cond, how="inner")
    first = F.col("_first_in_bk")
    prev = [F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_lp_{c}")).alias(f"_prev_{c}") for c in cols]
    has_prev = (~first | F.col("_carry").isNotNull()).alias("_has_prev")
    return joined.select(*df.columns, has_prev, *prev)
