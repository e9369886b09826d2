"""Every query with reference SQL returns exactly the rows the SQL states,
on the regular tables and on the copy with NULLs, repeated rows and keys."""

import pytest

from oracle import compare
from relgate.plans import batches, conform, fleet, history, keys, lib, loads, media, orders, pub
from relgate.plans.sql import available, reference_sql

MODULES = [pub, fleet, lib, media, orders, keys, conform, loads, batches, history]


def find_query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


BATCH_QUERIES = [n for n in available() if find_query(n) is not None]


def test_every_sql_file_has_a_query():
    assert set(available()) == set(BATCH_QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    ok, msg = compare(find_query(name)(spark, data_dir), reference_sql(name), data_dir)
    assert ok, msg
