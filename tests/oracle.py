"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from datetime import date, datetime

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in set(re.findall(r"\b(?:FROM|JOIN)\s+\(?\s*([a-z_]+)", sql, flags=re.I)):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """The Spark frame equals the SQL result as a multiset (or a list when ``ordered``),
    column by column in the SQL's column order; floats compare to ten digits."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert got == want
    else:
        missing, extra = Counter(want) - Counter(got), Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(want)} expected; missing {list(missing.items())[:5]}, "
            f"extra {list(extra.items())[:5]}")
