"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

import datetime
import json
import math


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _row(values):
    return tuple(_norm(v) for v in values)


def spark_rows(df):
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = v.asDict(recursive=True)
            elif isinstance(v, list):
                v = [x.asDict(recursive=True) if hasattr(x, "asDict") else x for x in v]
            vals.append(v)
        out.append(_row(vals))
    return out


def duck_rows(con, sql):
    return [_row(r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), repr(x)) for x in r)


def assert_same(df, con, sql, json_cols=()):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    cols = df.columns
    if json_cols:
        idx = [cols.index(c) for c in json_cols]
        def fix(rows):
            return [tuple(_norm(json.loads(v)) if i in idx and v is not None else v for i, v in enumerate(r)) for r in rows]
        got, want = fix(got), fix(want)
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got_s) == len(want_s), f"row count {len(got_s)} != {len(want_s)}"
    for g, w in zip(got_s, want_s):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
