import pytest

from clinspark.plans import registry
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("dedupe_abstracts", registry.DEDUPE_ROWS_SQL, ()),
    ("duplicate_key_summary", registry.DUPLICATE_KEY_SUMMARY_SQL, ()),
    ("repeat_widths", registry.REPEAT_WIDTHS_SQL, ()),
    ("merge_duplicate_records", registry.MERGE_DUPLICATE_RECORDS_SQL, ()),
    ("merged_records_wide", registry.MERGED_RECORDS_WIDE_SQL, ()),
    ("number_repeats", registry.NUMBER_REPEATS_SQL, ()),
    ("top_values", registry.TOP_VALUES_SQL, ()),
    ("audit_dates", registry.AUDIT_DATES_SQL, ()),
    ("impute_partial_dates", registry.IMPUTE_PARTIAL_DATES_SQL, ()),
    ("audit_registry_dates", registry.AUDIT_REGISTRY_DATES_SQL, ()),
    ("format_icd9", registry.FORMAT_ICD9_SQL, ()),
    ("profile_columns", registry.PROFILE_COLUMNS_SQL, ()),
    ("registry_profile_job", registry.REGISTRY_PROFILE_JOB_SQL, ()),
    ("csv_to_json_export", registry.CSV_TO_JSON_EXPORT_SQL, ("record",)),
]


@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, sql, json_cols, which):
    folder = sf_dir if which == "sf" else odd_dir
    df = getattr(registry, name)(spark, folder)
    assert_same(df, duck_for(folder), sql, json_cols)


def test_hand_worked_merge(spark):
    from clinspark.operators import records

    rows = [(1, "1", "lung", "I"), (2, "1", "colon", None), (3, "1", "lung", "I"), (4, "1", "lung", "II"), (5, "2", "skin", "I"),
            (6, None, "bone", "NA")]
    df = spark.createDataFrame(rows, "ord long, ID string, site string, stage string")
    widths = {r.column_name: r.width for r in records.repeat_widths(df, "ID", "ord", ["site", "stage"]).collect()}
    assert widths == {"site": 2, "stage": 3}
    wide = records.merge_duplicates_wide(df, "ID", "ord", ["site", "stage"])
    got = sorted((tuple(r) for r in wide.collect()), key=lambda r: (r[0] is None, r[0] or ""))
    assert got == [
        ("1", "colon", "lung", None, "I", "II"),
        ("2", "skin", None, "I", None, None),
        (None, "bone", None, "NA", None, None),
    ]
    first = records.number_repeats(df.filter("ID IS NOT NULL"), "ID", "ord").orderBy("ord").collect()
    assert [(r.ord, r.redcap_repeat_instance) for r in first] == [(1, 1), (2, 2), (4, 3), (5, 1)]
    clash = df.withColumn("site_1", df.site)
    with pytest.raises(ValueError):
        records.merge_duplicates_wide(clash, "ID", "ord", ["site", "stage"])


def test_numbering_is_independent_of_partitioning(spark):
    from pyspark.sql import functions as F

    from clinspark.operators.ranking import number_within

    base = spark.range(0, 20000).select(
        (F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string"))).alias("k"),
        (F.col("id") * 7).alias("pos"),
    )
    want = None
    for parts in (1, 5, 13):
        got = number_within(base.repartition(parts), ["k"], ["pos"], out="n", width=1000).orderBy("k", "pos").collect()
        if want is None:
            want = got
            hot = [r.n for r in got if r.k == "hot"]
            assert hot == list(range(1, len(hot) + 1))
        assert got == want


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_approx_distinct_within_bound(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    got = {r.column_name: (r["count"], r.approx_distinct) for r in registry.approx_distinct_profile(spark, folder).collect()}
    con = duck_for(folder)
    cols = [c for c, t in con.execute("SELECT column_name, column_type FROM (DESCRIBE abstracts)").fetchall() if t == "VARCHAR"]
    assert set(got) == set(cols)
    for c in cols:
        n, exact = con.execute(f"SELECT count({c}), count(DISTINCT {c}) FROM abstracts").fetchone()
        count, approx = got[c]
        assert count == n, c
        if exact < 100:
            assert approx == exact, c
        else:
            assert abs(approx - exact) <= 0.05 * exact, (c, approx, exact)


@pytest.mark.parametrize("hot_rows", [10_000, 3])
def test_merge_moves_each_row_once(spark, monkeypatch, hot_rows):
    """Subjects with many rows are merged another way, with the same result."""
    from clinspark.operators import records

    monkeypatch.setattr(records, "HOT_ROWS", hot_rows)
    rows = [(n, f"s{n % 7 if n % 3 else 0}", f"v{n * n % 5}" if n % 4 else None, n % 6) for n in range(60)] + [(60, "alone", None, 1), (61, None, "x", 2)]
    df = spark.createDataFrame(rows, "ord long, who string, site string, age int")
    last = {r[1:]: r[0] for r in rows}
    want = {}
    for (who, *values), _ in sorted(last.items(), key=lambda kv: kv[1]):
        for column, value in zip(("site", "age"), values, strict=True):
            seen = want.setdefault((who, column), [])
            seen += [] if value in seen else [value]
    want = {k: [v if v is None else str(v) for v in vs] for k, vs in want.items() if k[0]}
    merged = records.merge_long(df, "who", "ord", ["site", "age"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    got = {}
    for r in sorted(merged.collect(), key=lambda r: r.slot):
        got.setdefault((r.who, r.column_name), []).append(r.value)
    assert got == want
    wide = {(r.who, c): r[c] for r in records.merged_arrays(df, "who", "ord", ["site", "age"]).collect() if r.who for c in ("site", "age")}
    assert wide == want
    widths = {r.column_name: r.width for r in records.repeat_widths(df, "who", "ord", ["site", "age"]).collect()}
    assert widths == {c: max(len(v) for k, v in want.items() if k[1] == c) for c in ("site", "age")}
    if hot_rows > 60:
        assert plan.count("Exchange hashpartitioning") == 1


def test_merged_records_do_not_move_cell_by_cell(spark):
    """Two shuffles: of the rows with a subject, and of those without."""
    from clinspark.operators import records

    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, None, "x")], "ord long, who string, site string")
    merged = records.merged_arrays(df, "who", "ord", ["site"])
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted((r.first_seq, r.who, r.site) for r in merged.collect()) == [(1, "a", ["x", "y"]), (3, None, ["x"])]
