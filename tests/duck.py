"""Run reference SQL in DuckDB over a folder of Parquet tables."""

from __future__ import annotations

import os

import duckdb

TABLES = ("grader_ratings", "cohort_ratings", "rubric_key", "item_weights", "squad_roster", "trial_sessions")


def run(sql: str, folder: str, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    if columns is not None:
        idx = [cols.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    con.close()
    return rows
