"""Spellings are found as a plain count finds them, and the rewritten tables need no forgiving comparison."""

import unicodedata
from collections import Counter

from relgate.functions.text import fold_text
from relgate.plans.fleet import department_make_violations
from relgate.plans.spellings import CATEGORIES, KNOWN, conform_category_spellings
from relgate.sources.feeds import latest_per_key
from relgate.sources.tables import load
from tables import write_tables


def test_made_up_spellings(spark, scratch):
    decomposed = unicodedata.normalize("NFD", "Giáo khoa")
    genres = ["giáo khoa"] * 3 + [decomposed, "Thơ", "thơ", "thơ ", "thơ ", "Tho", "STRASSE", "straße", None, "", " "]
    data = write_tables(spark, f"{scratch}/data", {"pub_book": [(f"B{i}", "t", g) for i, g in enumerate(genres)]})
    got = {tuple(r)[2:] for r in conform_category_spellings(spark, data, f"{scratch}/out").collect()}
    assert got == {
        ("giáo khoa", "Giáo khoa", 3),  # the known spelling wins, though no row has it
        (decomposed, "Giáo khoa", 1),
        ("Thơ", "thơ ", 1), ("thơ", "thơ ", 1),  # the most frequent one
        ("straße", "STRASSE", 1), (" ", "", 1),  # a tie goes by code points
    }


def test_counts_and_rewritten_tables(spark, data_root, scratch):
    data = f"{data_root}/odd"
    got = {tuple(r) for r in conform_category_spellings(spark, data, f"{scratch}/once").collect()}
    expected = set()
    known = {fold_text(k): k for k in KNOWN}
    for name, columns in CATEGORIES.items():
        for column in columns:
            counts = Counter(r[0] for r in load(spark, data, name).select(column).collect() if r[0] is not None)
            best = {}
            for value, n in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
                best.setdefault(fold_text(value), known.get(fold_text(value), value))
            expected |= {(name, column, v, best[fold_text(v)], n) for v, n in counts.items() if best[fold_text(v)] != v}
    assert got == expected and expected
    assert conform_category_spellings(spark, f"{scratch}/once", f"{scratch}/twice").count() == 0
    for name, columns in CATEGORIES.items():
        before, after = load(spark, data, name), load(spark, f"{scratch}/once", name)
        assert before.count() == after.count()
        assert before.drop(*columns).exceptAll(after.drop(*columns)).count() == 0

    def broken(folder, relaxed):
        trips = latest_per_key(load(spark, data, "fleet_assignment"), ["assignment_id"])
        departments, vehicles = (load(spark, folder, name) for name in ("fleet_department", "fleet_vehicle"))
        found = department_make_violations(trips, load(spark, data, "fleet_employee"), departments, vehicles, relaxed=relaxed)
        return {r.assignment_id for r in found.collect()}

    assert broken(f"{scratch}/once", relaxed=False) == broken(data, relaxed=True)
