"""Column profiles and date audits of a registry extract.

Every profile is computed over a long ``(column_name, value)`` form, so the
number of scans stays the same however many columns the extract has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from clinspark.functions.columns import impute_partial_date, is_calendar_date
from clinspark.operators.ranking import running_within


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _long_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null (column_name, value) pairs of the given string columns."""
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value")
    return long.filter(F.col("value").isNotNull())


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-null (column_name, value); map-side combined."""
    return _long_text(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))


def top_values(
    df: DataFrame, cols: Sequence[str], k: int = 3, salt_buckets: int = 64, counts: DataFrame | None = None
) -> DataFrame:
    """The ``k`` most frequent non-null values per column (count desc, value asc).

    Two-level top-k: a window over ``(column, hash bucket of value)`` keeps
    ``k`` candidates per bucket, then a window over the column ranks at most
    ``k * salt_buckets`` rows. A column with millions of distinct values is
    never ranked in one task. ``counts`` (from :func:`value_counts`) may be
    passed in when the caller already has them.
    """
    counts = (value_counts(df, cols) if counts is None else counts).withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(salt_buckets)))
    by_count = [F.col("freq").desc(), F.col("value").asc()]
    local = counts.withColumn("_r", F.row_number().over(Window.partitionBy("column_name", "_b").orderBy(*by_count)))
    cand = local.filter(F.col("_r") <= k)
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*by_count)))
    return ranked.filter(F.col("rank") <= k).select(
        "column_name", F.col("rank").cast("int"), "value", F.col("freq").cast("bigint")
    )


def exact_percentile(df: DataFrame, cols: Sequence[str], q: float = 0.75, buckets: int = 256) -> DataFrame:
    """Exact percentile by linear interpolation between order statistics.

    Values are first reduced to distinct values with counts. Approximate
    quantiles (a bounded list per column, the only thing collected) cut them
    into ``buckets`` ranges of similar weight; running counts are taken
    within each range and offset by the ranges before it. No task holds a
    whole column, and ties collapse before any window runs.
    """
    cols = list(cols)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, p75 double")
    long = (
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        .unpivot([], cols, "column_name", "x")
        .filter(F.col("x").isNotNull())
    )
    distinct = long.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("cnt"))
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10000).alias(c) for c in cols]).first()
    bucket = F.lit(0)
    for c in cols:
        bounds = sorted({float(v) for v in (row[c] or [])})
        if bounds:
            arr = F.array(*[F.lit(v) for v in bounds])
            bucket = F.when(F.col("column_name") == c, F.size(F.filter(arr, lambda b: b <= F.col("x")))).otherwise(bucket)
    cum = running_within(distinct, ["column_name"], ["x"], "cum", weight=F.col("cnt"), bucket=bucket)
    n = distinct.groupBy("column_name").agg(F.sum("cnt").alias("n"))
    h = (F.col("n") - 1) * F.lit(q)
    pos = n.select(
        F.col("column_name").alias("_c"),
        (F.floor(h) + 1).cast("long").alias("lo"),
        F.least(F.floor(h) + 2, F.col("n")).cast("long").alias("hi"),
        (h - F.floor(h)).alias("frac"),
    )
    # One row per numeric column: small by construction.
    hit = cum.join(F.broadcast(pos), F.col("column_name") == F.col("_c"))
    covers = lambda r: (F.col("cum") - F.col("cnt") < F.col(r)) & (F.col(r) <= F.col("cum"))
    picked = hit.filter(covers("lo") | covers("hi"))
    return picked.groupBy("column_name").agg(
        (
            F.max(F.when(covers("lo"), F.col("x")))
            + F.first("frac") * (F.max(F.when(covers("hi"), F.col("x"))) - F.max(F.when(covers("lo"), F.col("x"))))
        ).alias("p75")
    )


def fill_counts(df: DataFrame) -> DataFrame:
    """Per column: non-null count and percentage of all rows, in one scan."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = one.unpivot(["_rows"], cols, "column_name", "count")
    return long.select(
        "column_name",
        F.col("count").cast("bigint"),
        F.when(F.col("_rows") > 0, F.col("count") * 100.0 / F.col("_rows")).alias("percentage"),
    )


def profile_columns(df: DataFrame, tops: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per column: count, percentage; text: distinct count, top value and count; numeric: p75.

    Columns of other types get only count and percentage. Ties of the top
    value go to the smaller value in code-point order. A caller that also
    needs more top values or the value counts passes them in, so they are
    aggregated once.
    """
    texts = text_columns(df)
    nums = numeric_columns(df)
    base = fill_counts(df)
    counts = value_counts(df, texts) if counts is None else counts
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("unique_values"))
    tops = top_values(df, texts, k=1, counts=counts) if tops is None else tops
    top1 = tops.filter(F.col("rank") == 1).select("column_name", F.col("value").alias("top_value"), F.col("freq").alias("top_freq"))
    out = base.join(distinct, "column_name", "left").join(top1, "column_name", "left")
    out = out.withColumn(
        "unique_values",
        F.when(F.col("column_name").isin(texts), F.coalesce("unique_values", F.lit(0)).cast("bigint")),
    )
    if nums:
        out = out.join(exact_percentile(df, nums), "column_name", "left")
    else:
        out = out.withColumn("p75", F.lit(None).cast("double"))
    return out.select("column_name", "count", "percentage", "unique_values", "top_value", "top_freq", "p75")


def approx_distinct_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Approximate distinct count per column, from one sketch per column in a single pass.

    Sketches of 2^14 registers are exact for a few hundred values and within
    about 1% beyond.
    """
    # The sketch passes over empty strings, so every value gets a first letter.
    sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(c)), 14)) for c in cols]
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("count"), F.coalesce(s, F.lit(0)).cast("double").alias("approx_distinct"))
        for c, s in zip(cols, sketches, strict=True)
    ]
    return df.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def audit_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per date column: non-null values checked and those failing strict yyyyMMdd."""
    long = _long_text(df, cols)
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        F.count_if(~is_calendar_date(F.col("value"))).cast("bigint").alias("invalid"),
    ).unionByName(
        df.sparkSession.createDataFrame([(c, 0, 0) for c in cols], "column_name string, checked bigint, invalid bigint")
    ).groupBy("column_name").agg(F.sum("checked").cast("bigint").alias("checked"), F.sum("invalid").cast("bigint").alias("invalid"))


def impute_partial_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace the date columns by their repaired values (see ``impute_partial_date``)."""
    return df.select(*[impute_partial_date(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def registry_date_status(raw: Column) -> Column:
    """``valid``, ``excused`` (a sentinel for unknown dates) or ``invalid``, after partial-date repair."""
    known = F.when(is_calendar_date(impute_partial_date(raw)), F.lit("valid")).otherwise(F.lit("invalid"))
    return F.when(raw.isin("99999999", "0"), F.lit("excused")).otherwise(known)


def audit_registry_dates(df: DataFrame, cols: Sequence[str], ord: str) -> DataFrame:
    """Per non-null registry date: repaired value and status valid, excused or invalid."""
    long = df.select(ord, *cols).unpivot([ord], list(cols), "column_name", "raw").filter(F.col("raw").isNotNull())
    raw = F.col("raw")
    return long.select(ord, "column_name", "raw", impute_partial_date(raw).alias("repaired"), registry_date_status(raw).alias("status"))


def registry_profile(df: DataFrame, date_cols: Sequence[str], ord: str) -> DataFrame:
    """Full profile: fill rate, top three values, percentile and invalid registry dates per column."""
    texts = text_columns(df)
    counts = value_counts(df, texts)
    tops = top_values(df, texts, k=3, counts=counts)
    base = profile_columns(df, tops=tops, counts=counts)
    second = tops.filter(F.col("rank") == 2).select(
        "column_name", F.col("value").alias("second_top_value"), F.col("freq").alias("second_top_value_freq")
    )
    third = tops.filter(F.col("rank") == 3).select(
        "column_name", F.col("value").alias("tertiary_top_value"), F.col("freq").alias("tertiary_top_value_freq")
    )
    invalid = (
        audit_registry_dates(df, date_cols, ord)
        .groupBy("column_name")
        .agg(F.count_if(F.col("status") == "invalid").cast("bigint").alias("invalid_dates"))
    )
    out = base.join(second, "column_name", "left").join(third, "column_name", "left").join(invalid, "column_name", "left")
    out = out.withColumn(
        "invalid_dates",
        F.when(F.col("column_name").isin(list(date_cols)), F.coalesce("invalid_dates", F.lit(0)).cast("bigint")),
    )
    return out.select(
        "column_name", "count", "percentage", "unique_values", "top_value", "top_freq",
        "second_top_value", "second_top_value_freq", "tertiary_top_value", "tertiary_top_value_freq",
        "p75", "invalid_dates",
    )


def rows_as_json(df: DataFrame, ord: str, cols: Sequence[str]) -> DataFrame:
    """Each row as a JSON object of its string columns, null written as ''."""
    rec = F.to_json(F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in cols]))
    return df.select(ord, rec.alias("record"))
