"""Changes between snapshots: rules on made-up rows, and the landed files in both directions."""

from __future__ import annotations

from collections import Counter

from cadastre import layouts as L
from cadastre.operators.loads import load_table
from cadastre.plans.changes import KEYS, snapshot_changes, table_changes
from cadastre.plans.loading import read_landed
from cadastre.sources import landing as LD

SCHEMA = "k string, a int, b string"


def changes(spark, new, old):
    found = table_changes(spark.createDataFrame(new, SCHEMA), spark.createDataFrame(old, SCHEMA), "k")
    return {r.key_value: (r.change, r.changed_columns) for r in found.collect()}


def test_added_removed_and_changed_keys(spark):
    new = [("same", 1, None), ("new", None, None), ("both", 2, "x"), ("null", None, "y"), (None, 9, "z"), ("twice", 1, "b"), ("twice", 1, "a")]
    old = [("same", 1, None), ("old", 5, "o"), ("both", 1, "w"), ("null", 3, "y"), (None, 8, "q"), ("twice", 1, "a")]
    assert changes(spark, new, old) == {
        "new": ("added", []), "old": ("removed", []), "both": ("changed", ["a", "b"]), "null": ("changed", ["a"]),
    }
    assert changes(spark, [], []) == {}


def first_rows(spark, sf_dir, month, name):
    """The first row of each key, picked in Python from the cleaned records of a month."""
    files = LD.landed_files(read_landed(spark, sf_dir)).where(f"snapshot = '{month}'")
    records = LD.record_rows(LD.parse_landed(files, (name,)))
    rows = {}
    for row in load_table(LD.positional(records, name), name).collect():
        key = row[KEYS[name]]
        if key is not None:
            order = [(v is not None, v if v is not None else 0) for v in row]
            rows[key] = min(rows.get(key, (order, row)), (order, row), key=lambda x: x[0])
    return {key: row for key, (_, row) in rows.items()}


def test_landed_months_against_a_plain_comparison(spark, sf_dir):
    found = {(r.table_name, r.key_value): (r.change, r.changed_columns) for r in snapshot_changes(spark, sf_dir).collect()}
    tables = {name for name, _ in found}
    expected = {}
    for name in tables:
        new, old = (first_rows(spark, sf_dir, month, name) for month in ("2026-12", "2026-11"))
        columns = [c for c in new[next(iter(new))].__fields__]
        for key in new.keys() | old.keys():
            if key not in old or key not in new:
                expected[name, key] = ("added" if key in new else "removed", [])
            elif differing := [c for c, a, b in zip(columns, new[key], old[key]) if a != b]:
                expected[name, key] = ("changed", differing)
    assert tables <= set(L.LARGE_TABLES) and found == expected

    back = snapshot_changes(spark, sf_dir, new="2026-11", old="2026-12").collect()
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert Counter(r.change for r in back) == Counter(swapped[change] for change, _ in found.values())
    assert snapshot_changes(spark, sf_dir, new="2001-01").collect() == []
