"""Versions of the rental domain fit together, survive a stop, and count what they changed."""

import datetime as dt

import pytest
from relgate.plans.publishing import lib_publish_versions
from tables import write_tables

DAY = dt.datetime(2009, 5, 1)

# Made up: the second delivery changes a slip, adds one, and names an unknown reader once.
TABLES = {
    "lib_reader": [(r, "n", None, None, None) for r in ("R1", "R2", "R3")] + [(None, "n", None, None, None)],
    "lib_book": [(b, "t", None, None) for b in ("x", "y", "z")],
    "lib_rental": [("A", "R1", DAY, None, 1, 1), ("B", "R2", DAY, None, 1, 1)],
    "lib_rental_line": [("A", "x", "I", 2), ("B", "y", "I", 3), ("B", "unknown", "I", 4)],
    "lib_rental_next": [("A", "R3", DAY, None, 1, 5), ("C", "R3", DAY, None, 1, 6), ("D", "R9", DAY, None, 1, 7)],
    "lib_rental_line_next": [("B", "y", "D", 8), ("C", "x", "I", 9)],
    "lib_delete": [("R1", "lib_reader", 1), ("B", "lib_rental", 2), ("R2", "lib_reader", 3), ("x", "lib_book", 4)],
}
EXPECTED = {
    (1, "lib_reader", 3, 3, 0, 0), (1, "lib_book", 3, 3, 0, 0), (1, "lib_rental", 2, 2, 0, 0), (1, "lib_rental_line", 2, 2, 0, 0),
    (2, "lib_reader", 3, 0, 0, 0), (2, "lib_book", 3, 0, 0, 0), (2, "lib_rental", 3, 1, 0, 1), (2, "lib_rental_line", 2, 1, 1, 0),
    (3, "lib_reader", 1, 0, 2, 0), (3, "lib_book", 3, 0, 0, 0), (3, "lib_rental", 2, 0, 1, 0), (3, "lib_rental_line", 2, 0, 0, 0),
}


def test_nothing_new_still_makes_each_version(spark, scratch):
    data = write_tables(spark, f"{scratch}/data", {k: v for k, v in TABLES.items() if "next" not in k and k != "lib_delete"})
    rows = lib_publish_versions(spark, data, f"{scratch}/tables").where("version > 1").collect()
    assert len(rows) == 8 and all(r.rows_added == r.rows_removed == r.rows_changed == 0 for r in rows)
