"""Stretches of wrong counts, on made-up statements and against the rule for the final state."""

from relgate.plans.history import continued_feeds, lib_count_mismatch_history
from relgate.plans.lib import header_line_mismatches
from relgate.sources.feeds import current_lines, latest_per_key
from tables import write_tables


def slip(key, declared, batch):
    return (key, "R1", None, None, declared, batch)


def test_stretches_begin_end_and_return(spark, scratch):
    data = write_tables(spark, scratch, {
        # A repeated row, a count that becomes unknown, and lines that come before their slip.
        "lib_rental": [slip("A", 1, 1), slip("A", 1, 1), slip("B", 2, 1), slip("B", None, 5), slip("C", 3, 6)],
        "lib_rental_line": [
            ("A", "x", "I", 2), ("A", "y", "I", 3), ("A", "y", "I", 3), ("A", "y", "D", 4), ("A", "z", "I", 7),
            ("B", "x", "I", 3), ("C", "x", "I", 2), ("A", "x", "I", 6),
        ],
        # Batch 7 was judged before; its statement must not apply again.
        "lib_rental_next": [slip("A", 9, 7), slip("C", 1, 9)],
        "lib_rental_line_next": [("A", "z", "D", 7), ("B", "y", "I", 8)],
    })
    got = {tuple(r) for r in lib_count_mismatch_history(spark, data).collect()}
    assert got == {
        ("A", 3, 4, 1, 2, 1),
        ("A", 7, None, 1, 2, 2),
        ("B", 3, 5, 2, 1, 2),
        ("C", 6, 9, 3, 1, 3),
    }


def test_open_stretches_are_the_final_mismatches(spark, data_root):
    data = f"{data_root}/odd"
    slips, lines = continued_feeds(spark, data)
    final = header_line_mismatches(latest_per_key(slips, ["rental_id"]), current_lines(lines))
    open_ = lib_count_mismatch_history(spark, data).where("until_batch is null")
    expected = {r.rental_id for r in final.collect()}
    assert expected and {r.rental_id for r in open_.collect()} == expected


def test_empty_feeds(spark, scratch):
    assert lib_count_mismatch_history(spark, write_tables(spark, scratch, {})).count() == 0
