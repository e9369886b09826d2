"""Rebooked trips keep the laws: no clashes, and nobody is left out who would fit."""

import random
from collections import defaultdict

import pytest

from relgate.operators.rebooking import keep_disjoint, rebook
from relgate.plans.rebookings import fleet_rebook_trips


def clash(a, b):
    return a[0] < b[1] and b[0] < a[1]


def keepers(trips):
    """Keys kept, one trip after the other; trips are (key, resource, start, end)."""
    kept, out = defaultdict(list), set()
    for key, resource, start, end in sorted(trips, key=lambda t: (t[3], t[0])):
        if not any(clash((start, end), other) for other in kept[resource]):
            kept[resource].append((start, end))
            out.add(key)
    return out


def check_laws(trips, pools, kept, new):
    """``new`` maps each key that isn't kept to its new resource or None."""
    assert set(new) == {t[0] for t in trips} - kept
    taken = defaultdict(list)
    for key, resource, start, end in trips:
        place = resource if key in kept else new[key]
        if place is not None:
            assert key in kept or (place != resource and pools[place] == pools[resource] is not None)
            assert not any(clash((start, end), other) for other in taken[place])
            taken[place].append((start, end))
    for key, resource, start, end in trips:
        if key not in kept and new[key] is None and pools[resource] is not None:
            same = [r for r, pool in pools.items() if pool == pools[resource]]
            assert all(any(clash((start, end), other) for other in taken[r]) for r in same)


@pytest.mark.parametrize("span", [3, 50, 100_000])
def test_made_up_bookings(spark, span):
    # A third of all bookings fall on one resource; lengths run from 1 to several hundred.
    rng = random.Random(span)
    pools = {f"v{i}": rng.choice(["a", "b", "c", None]) for i in range(24)} | {"busy": "a"}
    trips = []
    for i in range(900):
        start = rng.randrange(-500, 1500)
        resource = "busy" if i % 3 == 0 else f"v{rng.randrange(20)}"
        trips.append((f"t{i}", resource, start, start + rng.choice([1, 2, 3, 4, 8, 30, 60, 400])))
    bookings = spark.createDataFrame(trips, "key string, resource string, start long, end long").repartition(5)
    resources = spark.createDataFrame(list(pools.items()), "resource string, pool string")
    kept = keep_disjoint(bookings).checkpoint()
    keys = {r.key for r in kept.collect()}
    assert keys == keepers(trips)
    moving = bookings.join(resources, "resource").join(kept, "key", "left_anti")
    found = {r.key: r.resource for r in rebook(moving, kept, resources, span).collect()}
    assert len(found) > 50
    check_laws(trips, pools, keys, {t[0]: found.get(t[0]) for t in trips if t[0] not in keys})


def test_nothing_to_place(spark):
    none = spark.createDataFrame([], "key string, resource string, start long, end long, pool string")
    assert keep_disjoint(none).count() == 0
    assert rebook(none, none, none, 10).count() == 0
