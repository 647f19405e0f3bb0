"""Duplicate records: drop repeated rows, summarise repeated keys, merge per key.

Row order is an explicit, unique position column (``ord``); no job relies on
the physical order of a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.operators.ranking import dense_first_seen, number_within
from clinspark.sources.scratch import stored

#: A key with more rows than this is merged by many tasks.
HOT_ROWS = 10_000


def dedupe_rows(df: DataFrame, ord: str, keep: str = "last") -> DataFrame:
    """Drop whole-row duplicates (every column but ``ord``; null equals null).

    One grouping with ``max``/``min`` of the position: Spark combines map-side,
    so a group of many copies never reaches one task as raw rows.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    others = [c for c in df.columns if c != ord]
    pick = F.max(ord) if keep == "last" else F.min(ord)
    return df.groupBy(*others).agg(pick.alias(ord)).select(*df.columns)


def duplicate_key_summary(df: DataFrame, key: str, ord: str) -> DataFrame:
    """One row: non-null keys, column count, surplus rows and repeated keys after keep-last dedupe."""
    before = df.agg(
        F.count(key).cast("bigint").alias("non_null_keys"),
        F.lit(None).cast("bigint").alias("surplus_rows"),
        F.lit(None).cast("bigint").alias("repeated_keys"),
    )
    after = (
        dedupe_rows(df, ord, "last")
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.lit(None).cast("bigint").alias("non_null_keys"),
            (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
            F.count_if(F.col("n") >= 2).cast("bigint").alias("repeated_keys"),
        )
    )
    # Two one-row aggregates folded into one row by a union, not a join.
    return before.unionByName(after).agg(
        F.max("non_null_keys").alias("non_null_keys"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.max("surplus_rows").alias("surplus_rows"),
        F.max("repeated_keys").alias("repeated_keys"),
    )


def _long_values(df: DataFrame, key: str, ord: str, columns: Sequence[str]) -> DataFrame:
    """(key, ord, column_name, value) for the non-null keys, every value as text."""
    typed = df.filter(F.col(key).isNotNull()).select(
        key, ord, *[F.col(c).cast("string").alias(c) for c in columns]
    )
    return typed.unpivot([key, ord], list(columns), "column_name", "value")


def _usual_and_hot(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Rows of the non-null keys with at most ``HOT_ROWS`` rows, and those of the other keys, if there are any."""
    named = df.filter(F.col(key).isNotNull())
    hot = stored(named.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > HOT_ROWS).select(key))
    if hot.isEmpty():
        return named, None
    return named.join(hot, key, "left_anti"), named.join(hot, key, "left_semi")


def _value_lists(df: DataFrame, key: str, ord: str, columns: Sequence[str]) -> DataFrame:
    """(first_seq, key, *columns): one row per key, every column an array of its distinct values by first position.

    Whole rows move to their key once; keep-last dedupe and the lists need no
    further shuffle. A key's rows are held together, so hot keys are not for
    this.
    """
    rows = dedupe_rows(df.repartition(key), ord, "last")
    row = F.struct(F.col(ord).alias("_o"), *[F.col(c).cast("string").alias(c) for c in columns])
    gathered = rows.groupBy(key).agg(F.min(ord).alias("first_seq"), F.array_sort(F.collect_list(row)).alias("_r"))
    return gathered.select("first_seq", key, *[F.array_distinct(F.col("_r")[c]).alias(c) for c in columns])


def _per_column(df: DataFrame, columns: Sequence[str], value: Callable[[str], Column], *keep: str) -> DataFrame:
    """(*keep, column_name, _v): ``value`` of every column, a row each, without moving any."""
    return df.select(*keep, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("_v")) for c in columns])))


def repeat_widths(df: DataFrame, key: str, ord: str, columns: Sequence[str]) -> DataFrame:
    """Per column, the most distinct values (null counting as one) any key holds, after keep-last dedupe."""
    usual, hot = _usual_and_hot(df, key)
    widths = _per_column(_value_lists(usual, key, ord, columns), columns, F.size).select("column_name", F.col("_v").alias("w"))
    if hot:
        values = _long_values(dedupe_rows(hot, ord, "last"), key, ord, columns).select(key, "column_name", "value").distinct()
        widths = widths.unionByName(values.groupBy(key, "column_name").agg(F.count(F.lit(1)).alias("w")).drop(key))
    return widths.groupBy("column_name").agg(F.max("w").cast("int").alias("width"))


def merge_long(df: DataFrame, key: str, ord: str, columns: Sequence[str]) -> DataFrame:
    """Merged records in long form: one row per (key, column_name, slot).

    After keep-last dedupe, each column's distinct values per key are
    numbered by first position; null is a value and takes a slot. Columns
    are merged independently. Keys that are null are not merged.
    """
    usual, hot = _usual_and_hot(df, key)
    lists = _per_column(_value_lists(usual, key, ord, columns), columns, F.col, key)
    slots = lists.select(key, "column_name", F.posexplode("_v").alias("slot", "value"))
    if hot:
        values = _long_values(dedupe_rows(hot, ord, "last"), key, ord, columns)
        numbered = dense_first_seen(values, [key, "column_name"], "value", ord, out="slot")
        slots = slots.unionByName(numbered.select(key, "column_name", F.col("slot").cast("int"), "value"))
    return slots


def merged_names(key: str, columns: Sequence[str], widths: Mapping[str, int], existing: Sequence[str] = ()) -> list[tuple[str, int, str]]:
    """(column, slot, name) of the merged file's columns ``c, c_1, c_2 ...``; a name that is already a column raises."""
    taken = set(existing) | {key} | set(columns)
    names = [(c, k, f"{c}_{k}" if k else c) for c in columns for k in range(max(int(widths.get(c, 1)), 1))]
    clash = sorted(name for _, k, name in names if k and name in taken)
    if clash:
        raise ValueError(f"generated columns {clash} already exist")
    return names


def merged_arrays(df: DataFrame, key: str, ord: str, columns: Sequence[str]) -> DataFrame:
    """Merged records with one array per column: its distinct values by first position, null counting as one.

    One row per non-null key, and one for each row without a key.
    ``first_seq`` is the smallest position that went into the row, after
    keep-last dedupe.
    """
    usual, hot = _usual_and_hot(df, key)
    merged = _value_lists(usual, key, ord, columns)
    if hot:
        values = _long_values(dedupe_rows(hot, ord, "last"), key, ord, columns).groupBy(key, "column_name", "value").agg(F.min(ord).alias("_first"))
        lists = values.groupBy(key, "column_name").agg(
            F.min("_first").alias("_first"), F.array_sort(F.collect_list(F.struct("_first", "value"))).alias("_v")
        )
        merged = merged.unionByName(lists.groupBy(key).agg(
            F.min("_first").alias("first_seq"),
            *[F.first(F.when(F.col("column_name") == c, F.col("_v.value")), ignorenulls=True).alias(c) for c in columns],
        ))
    loose = dedupe_rows(df.filter(F.col(key).isNull()), ord, "last").select(
        F.col(ord).alias("first_seq"), key, *[F.array(F.col(c).cast("string")).alias(c) for c in columns]
    )
    return merged.select("first_seq", key, *columns).unionByName(loose)


def merged_lines(merged: DataFrame, key: str, columns: Sequence[str], widths: Mapping[str, int]) -> DataFrame:
    """Rows of :func:`merged_arrays` as comma-separated lines, every column padded to its width."""

    def field(c):
        return F.coalesce(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))

    slots = [
        F.concat(F.array_join(F.transform(c, field), ","), F.repeat(F.lit(","), F.lit(int(widths.get(c, 1))) - F.size(c))) for c in columns
    ]
    return merged.select(F.concat_ws(",", field(F.col(key)), *slots).alias("value"))


def widen_merged(
    merged: DataFrame,
    key: str,
    columns: Sequence[str],
    widths: Mapping[str, int],
    existing: Sequence[str] = (),
) -> DataFrame:
    """Spread the long form over ``c, c_1, c_2 ...`` columns, one row per key.

    ``widths`` comes from :func:`repeat_widths` (a one-row-per-column result)
    or from the caller, so the schema is fixed before the data is touched.
    A generated name that is already a column raises. For subjects with
    thousands of values use :func:`merged_arrays`, whose schema stays narrow.
    """
    names = merged_names(key, columns, widths, existing)
    entries = merged.groupBy(key).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws("\u0001", "column_name", F.col("slot").cast("string")), "value"))
        ).alias("_m")
    )
    return entries.select(key, *[F.col("_m").getItem(f"{c}\u0001{k}").alias(n) for c, k, n in names])


def merge_duplicates_wide(
    df: DataFrame,
    key: str,
    ord: str,
    columns: Sequence[str],
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Flagship merge, wide form: one row per key, then the unmerged null-key rows."""
    if widths is None:
        widths = {r["column_name"]: r["width"] for r in repeat_widths(df, key, ord, columns).collect()}
    merged = merge_long(df, key, ord, columns)
    wide = widen_merged(merged, key, columns, widths, existing=df.columns)
    loose = df.filter(F.col(key).isNull()).select(key, *[F.col(c).cast("string") for c in columns])
    return wide.unionByName(loose, allowMissingColumns=True)


def number_repeats(df: DataFrame, key: str, ord: str, form: str = "abstract") -> DataFrame:
    """Repeat instances of one form per key, after keep-first dedupe.

    ``record_id``, ``redcap_repeat_instrument`` and ``redcap_repeat_instance``
    come first; the other columns follow unchanged. Numbering uses
    :func:`number_within`, so a key holding a large share of the rows is
    spread over many tasks.
    """
    kept = dedupe_rows(df, ord, "first").filter(F.col(key).isNotNull())
    numbered = number_within(kept, [key], [ord], out="redcap_repeat_instance")
    rest = [c for c in df.columns if c != key]
    return numbered.select(
        F.col(key).alias("record_id"),
        F.lit(form).alias("redcap_repeat_instrument"),
        "redcap_repeat_instance",
        *rest,
    )


def first_per_key(df: DataFrame, keys: Sequence[str], ord: str, keep: str = "first") -> DataFrame:
    """One row per key: the one with the smallest (or largest) position.

    An aggregate (``min_by``/``max_by`` of a struct), so Spark combines
    partial results map-side and a hot key does not pile up in one task.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    pick = F.min_by(row, F.col(ord)) if keep == "first" else F.max_by(row, F.col(ord))
    return df.groupBy(*keys).agg(pick.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def nest_children(
    parent: DataFrame,
    key: str,
    children: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Attach each child table as an array ordered by the child's position column.

    Each child is aggregated to one row per key before the join, so the
    parent never multiplies by its children. A parent without children of a
    kind gets null there (omitted from written JSON); orphans are dropped.
    Keys are compared after casting both sides to the parent key's type.
    """
    out = parent
    key_type = parent.schema[key].dataType
    for name, (child, ord) in children.items():
        fields = [c for c in child.columns if c != key]
        nested = (
            child.withColumn(key, F.col(key).cast(key_type))
            .groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(ord).alias("_o"), *[F.col(c) for c in fields]))).alias("_a"))
            .select(key, F.transform("_a", lambda s: s.dropFields("_o")).alias(name))
        )
        out = out.join(nested, key, "left")
    return out


def upsert_by_key(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    ord: str | None = None,
    insert: bool = False,
) -> DataFrame:
    """Replace target rows by key with updates, the last update winning.

    Without ``insert`` keys absent from the target are ignored. Only an
    anti join, a semi join and a union: no per-row writes.
    """
    if ord is not None:
        updates = first_per_key(updates, [key], ord, keep="last").select(*updates.columns).drop(ord)
    updates = updates.select(*target.columns)
    if not insert:
        updates = updates.join(target.select(key), key, "left_semi")
    kept = target.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates)
