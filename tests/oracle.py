"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import duckdb

TABLES = [
    "basket_item",
    "user_order_code_rating",
    "order_code_recommendation",
    "rules_master",
    "rules_detail",
    "basket_lines",
    "rating_lines",
]


def _norm(col: str, dtype: str) -> str:
    q = f'"{col}"'
    t = dtype.upper()
    if t in ("DOUBLE", "FLOAT", "REAL") or t.startswith("DECIMAL"):
        return f"round({q}::DOUBLE, 8) AS {q}"
    if t in ("DOUBLE[]", "FLOAT[]"):
        return f"list_transform({q}, lambda x: round(x::DOUBLE, 8)) AS {q}"
    if t.startswith("TIMESTAMP"):
        return f"epoch_us({q}) AS {q}"
    return q


def differences(sdf, sql: str, root: str) -> tuple[int, int, int, int]:
    """(rows got, rows wanted, got-not-wanted, wanted-not-got) as multisets."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    got = sdf.toArrow()
    con.register("got_raw", got)
    con.execute(f"CREATE TEMP TABLE want_raw AS {sql}")
    types = {r[0]: r[1] for r in con.execute("DESCRIBE got_raw").fetchall()}
    cols = list(sdf.columns)
    sel = ", ".join(_norm(c, types[c]) for c in cols)
    con.execute(f"CREATE TEMP TABLE g AS SELECT {sel} FROM got_raw")
    con.execute(f"CREATE TEMP TABLE w AS SELECT {sel} FROM want_raw")
    n_g = con.execute("SELECT count(*) FROM g").fetchone()[0]
    n_w = con.execute("SELECT count(*) FROM w").fetchone()[0]
    a = con.execute("SELECT count(*) FROM (SELECT * FROM g EXCEPT ALL SELECT * FROM w)").fetchone()[0]
    b = con.execute("SELECT count(*) FROM (SELECT * FROM w EXCEPT ALL SELECT * FROM g)").fetchone()[0]
    return n_g, n_w, a, b


def assert_matches(sdf, sql: str, root: str) -> None:
    n_g, n_w, a, b = differences(sdf, sql, root)
    assert (n_g, a, b) == (n_w, 0, 0), f"got {n_g} rows, want {n_w}; {a} unexpected, {b} missing"
