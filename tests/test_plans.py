"""Physical plan properties: no Python in the hot path of the queries, leader
filters trimmed before the shuffle, filters pushed into the Parquet scan."""

import pytest

from relgate.plans import fleet, lib, media, orders, pub


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    media.top_customers_per_genre, pub.top_authors_per_publisher, lib.top_titles_per_genre,
    fleet.least_make_drivers_per_department, orders.cheapest_parts_per_type,
])
def test_group_leaders_aggregate_and_join_without_windows(spark, data_root, query):
    text = plan(query(spark, f"{data_root}/sf0.001"))
    assert "rank(" not in text
    assert "Python" not in text and "ArrowEval" not in text


@pytest.mark.parametrize("query", [lib.readers_most_genres, lib.top_books_per_year, orders.top_customers_by_orders])
def test_top_n_ranks_only_a_bounded_set_of_values(spark, data_root, query):
    text = plan(query(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text or "TakeOrderedAndProject(limit=" in text
    assert "Python" not in text and "ArrowEval" not in text


@pytest.mark.parametrize("query", [
    fleet.heads_driving_all_vehicles, lib.readers_all_genres,
    orders.customers_all_part_types, pub.coauthor_pairs, lib.reader_activity_summary,
])
def test_no_python_and_no_unbounded_cross_join(spark, data_root, query):
    text = plan(query(spark, f"{data_root}/sf0.001"))
    assert "Python" not in text and "ArrowEval" not in text
    assert "CartesianProduct" not in text


def test_year_and_equality_filters_reach_the_scan(spark, data_root):
    text = plan(lib.readers_by_genre_year(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(genre), EqualTo(genre," in text
    text = plan(fleet.drivers_by_department_vehicle(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(make,Toyota)" in text and "EqualTo(seats,4)" in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan(media.top_customers_per_genre(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint>" in text
    assert "o_totalprice" not in text


def test_forgiving_text_is_folded_on_dimension_tables_only(spark, data_root):
    text = plan(fleet.rule_department_make_relaxed(spark, f"{data_root}/sf0.001"))
    folded = [line for line in text.splitlines() if "folded(" in line]
    assert folded and not any("assignment_id" in line for line in folded)
