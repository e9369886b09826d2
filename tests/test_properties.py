"""Properties: results do not depend on partitioning, and a rejected batch
leaves no trace in the final table."""

import pytest

from relgate.plans import fleet, lib, media, pub
from relgate.session import run_dir


@pytest.mark.parametrize("query", [
    media.top_customers_per_genre, lib.top_books_per_year, fleet.heads_driving_all_makes, pub.coauthor_pairs,
])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_root, query):
    data_dir = f"{data_root}/sf0.001"
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(sorted(tuple(r) for r in query(spark, data_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


@pytest.mark.parametrize("apply", [pub.release_guarded_apply, fleet.assignment_guarded_apply, lib.rental_guarded_apply])
def test_rejected_batches_change_nothing(spark, data_root, apply):
    data_dir = f"{data_root}/odd"
    final, rejected = apply(spark, data_dir, run_dir(spark, "property"))
    bad = {r.batch_id for r in rejected.select("batch_id").distinct().collect()}
    assert bad, "the dirty tables should reject some batch"
    assert final.where(final.batch_id.isin(list(bad))).count() == 0
