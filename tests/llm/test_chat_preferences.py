"""Preference pairs, compared with a plain version. All conversations are made up for the test."""

import random

from relgate.llm.chat_preferences import preference_pairs

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(good, bad):
    shared = 0
    while shared < min(len(good), len(bad)) and good[shared][1:] == bad[shared][1:]:
        shared += 1

    def segments(turns):
        return [s for _, role, text in turns for s in ((f"<|{role or 'unknown'}|>\n", False), (f"{text or ''}<|end|>\n", role == "assistant"))]

    return "".join(s for s, _ in segments(good[:shared])), segments(good[shared:]), segments(bad[shared:]), shared


def test_pairs_equal_a_plain_version(spark):
    rng = random.Random(1)
    sides = [{}, {}]
    for conv in range(60):
        start = [(t, rng.choice(["user", "assistant", "system"]), f"t{t}") for t in range(rng.randint(0, 4))]
        for side in sides:
            more = range(len(start), len(start) + rng.randint(0, 3))
            side[conv] = start + [(t, rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "", None])) for t in more]
    rows = [[(c, *t) for c, turns in side.items() for t in turns] for side in sides]
    tables = [spark.createDataFrame(r + r[:5], SCHEMA).repartition(3) for r in rows]
    got = {
        r.conv_id: (r.prompt, [tuple(s) for s in r.chosen], [tuple(s) for s in r.rejected], r.prompt_turns)
        for r in preference_pairs(*tables).collect()
    }
    assert got == {c: plain(sides[0][c], sides[1][c]) for c in range(60) if sides[0][c] and sides[1][c]}


def test_only_whole_pairs_are_formatted(spark):
    table = spark.createDataFrame([(1, 0, "user", "hi"), (None, 0, "user", "hi"), (2, None, None, None)], SCHEMA)
    got = {r.conv_id: (r.prompt, r.chosen, r.rejected) for r in preference_pairs(table, table.withColumn("good", table.turn)).collect()}
    assert got == {1: ("<|user|>\nhi<|end|>\n", [], []), 2: ("<|unknown|>\n<|end|>\n", [], [])}
    assert preference_pairs(table, table.limit(0)).count() == 0
