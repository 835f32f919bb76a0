"""Small rating tables written as Parquet, for hand-checked tests.

Squad names, items and graders are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from gradewise.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def golden_rows():
    """Three squads in one SH trial: two Task items (T1, T2) and two Performance items (P1, P2)."""
    ratings = [
        ("Squad1", "R1", "T1", "g1", 2), ("Squad1", "R1", "T1", "g2", 2), ("Squad1", "R2", "T1", "g1", 0),
        ("Squad1", "R1", "T2", "g1", 2), ("Squad1", "R1", "P1", "g1", 9), ("Squad1", "R1", "P1", "g2", 7),
        ("Squad1", "R1", "P2", "g1", 2),
        ("Squad2", "R1", "T1", "g1", 2), ("Squad2", "R1", "T1", "g2", None),
        ("Squad2", "R1", "P1", "g1", 6), ("Squad2", "R1", "P2", "g1", 4),
        ("Squad3", "R1", "T1", "g1", 0), ("Squad3", "R1", "T2", "g1", 2), ("Squad3", "R1", "P1", "g1", 4),
    ]
    grader = [(i + 1, f"SH_{p}_Trial1", room, d, "PointsBased", None if x is None else float(x), g,
               T0 + dt.timedelta(minutes=i), None)
              for i, (p, room, d, g, x) in enumerate(ratings)]
    rubric = [("T1", "Task", "Clearing", 1, "a"), ("T2", "Task", "Clearing", 1, "b"),
              ("P1", "Performance", "Speed", 2, "c"), ("P2", "Performance", "Control", 3, "d")]
    weights = [("T1", "a", 0.5, 0.25, 0.75), ("T2", "b", 0.5, 0.75, 0.25)]
    roster = [("Squad1", "Alpha", None), ("Squad2", "Alpha", "1st"), ("Squad3", "Bravo", None)]
    return {"grader_ratings": grader, "cohort_ratings": [], "rubric_key": rubric, "item_weights": weights,
            "squad_roster": roster, "trial_sessions": []}


def write_tables(spark, folder, tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
