"""Result comparison helpers for tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["squad_players", "squad_performance", "injury_events", "injury_summary_store",
          "model_scores", "stat_extract", "injury_reports"]


def sql_text(name: str) -> str:
    import squadlens.plans as plans
    with open(os.path.join(os.path.dirname(plans.__file__), f"{name}.sql")) as fh:
        return fh.read()


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [x[0] for x in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, dict):
        return {k: norm(x) for k, x in sorted(v.items(), key=lambda kv: str(kv[0]))}
    if hasattr(v, "asDict"):
        return [norm(x) for x in v]
    return v


def same(a, b, tol=1e-6) -> bool:
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return set(map(str, a)) == set(map(str, b)) and all(
            same(a[k], b[k], tol) for k in a)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, keys: list[str] | None, tol=1e-6):
    cols, drows = duck_rows(data_dir, sql)
    srows = spark_df.collect()
    scols = spark_df.columns
    assert scols == cols, f"columns differ:\n spark {scols}\n duck  {cols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duck {len(drows)}"
    if keys:
        idx = [cols.index(k) for k in keys]
        dmap = {tuple(norm(r[i]) for i in idx): r for r in drows}
        assert len(dmap) == len(drows), "duplicate keys in oracle rows"
        bad = []
        for s in srows:
            k = tuple(norm(s[i]) for i in idx)
            d = dmap.get(k)
            if d is None:
                bad.append(("missing", k))
                continue
            for j, col in enumerate(cols):
                if not same(s[j], d[j], tol):
                    bad.append((k, col, s[j], d[j]))
        assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    else:
        ss = sorted([tuple(map(lambda x: str(norm(x)), r)) for r in srows])
        ds = sorted([tuple(map(lambda x: str(norm(x)), r)) for r in drows])
        if ss != ds:
            for a, b in zip(srows, drows):
                for j, col in enumerate(cols):
                    assert same(a[j], b[j], tol), (col, a[j], b[j])
