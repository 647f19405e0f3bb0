"""Join helpers: broadcasts only of sides with a checked size, and salting of hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is left to
    a shuffle join, where adaptive execution may still broadcast it at run
    time or split skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def salted_lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread: str,
    how: str = "inner",
    hot_rows: int = 1_000_000,
    fanout: int = 32,
    max_hot_keys: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join of a large side whose keys may be hot with a lookup side (each key at most once).

    Keys holding more than ``hot_rows`` rows of ``big`` are found by a
    count (combined map-side); at most ``count(big) / hot_rows`` keys can
    qualify, and the list is read (at most ``max_hot_keys + 1`` rows) and
    broadcast only when it holds at most ``max_hot_keys`` keys. Rows of
    a hot key are spread over ``fanout`` salts by a hash of ``spread`` (a
    column that varies within a key, e.g. a position), and the lookup rows
    of hot keys are copied once per salt, so no hot key is joined in one
    task. Other keys join as usual. With more than ``max_hot_keys`` hot keys
    the plain join is used, and adaptive execution splits skewed partitions;
    with none, the plain join is used as is.
    """
    on = list(on)
    counted = big.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > hot_rows).select(*on)
    found = counted.limit(max_hot_keys + 1).collect()
    if not found or len(found) > max_hot_keys:
        return big.join(lookup, on, how)
    # The checked, bounded key list becomes a literal table, so neither side
    # is evaluated again to build it.
    hot = F.broadcast(big.sparkSession.createDataFrame(found, counted.schema).withColumn("_hot", F.lit(True)))
    salted = big.join(hot, on, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(spread)), F.lit(fanout))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(fanout - 1))).otherwise(F.array(F.lit(0)))
    replicated = lookup.join(hot, on, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted.join(replicated, on + ["_salt"], how).drop("_salt")
