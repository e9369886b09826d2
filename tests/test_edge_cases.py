"""Edge cases of the domain questions and rules on small made-up tables.

All names, codes and dates below are invented for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from relgate.functions.dates import round_to_minute
from relgate.functions.numbers import conform_double_decimal, conform_text_decimal
from relgate.plans import fleet, lib, media, orders, pub
from tables import write_tables

T = dt.datetime


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_publisher_tie_goes_to_smallest_name_and_null_can_win(spark, scratch):
    d = write_tables(spark, scratch + "/a", {
        "pub_book": [("B1", "t", "G1"), ("B2", "t", "G2")],
        "pub_release": [("R1", "B1", T(2006, 1, 1), 1, "Zeta", 1), ("R2", "B2", T(2006, 1, 1), 1, "Zeta", 1),
                        ("R3", "B1", T(2006, 1, 1), 1, "Alpha", 1), ("R4", "B2", T(2006, 1, 1), 1, "Alpha", 1)],
    })
    assert rows(pub.publisher_most_genres(spark, d), "publisher", "genre_count") == [("Alpha", 2)]
    d = write_tables(spark, scratch + "/b", {
        "pub_book": [("B1", "t", "G1"), ("B2", "t", "G2"), ("B3", "t", "G3")],
        "pub_release": [("R1", "B1", T(2006, 1, 1), 1, None, 1), ("R2", "B2", T(2006, 1, 1), 1, None, 1),
                        ("R3", "B3", T(2006, 1, 1), 1, None, 1), ("R4", "B1", T(2006, 1, 1), 1, "Alpha", 1)],
    })
    assert rows(pub.publisher_most_genres(spark, d), "publisher", "genre_count") == [(None, 3)]


def test_top_authors_count_releases_not_copies(spark, scratch):
    d = write_tables(spark, scratch, {
        "pub_author": [("A", "An", None, None, None), ("B", "Bình", None, None, None)],
        "pub_book": [("B1", "t", "G"), ("B2", "t", "G")],
        "pub_author_book": [("A", "B1"), ("A", "B1"), ("B", "B2")],
        "pub_release": [("R1", "B1", T(2006, 1, 1), 1, "P", 1), ("R2", "B1", T(2006, 2, 1), 1, "P", 1),
                        ("R3", "B2", T(2006, 1, 1), 1000, "P", 1)],
    })
    assert rows(pub.top_authors_per_publisher(spark, d), "publisher", "author_id", "release_count") == [("P", "A", 2)]


def test_authors_by_genre_publisher_once_and_exact_text(spark, scratch):
    d = write_tables(spark, scratch, {
        "pub_author": [("A", "An", None, "0903", None), ("B", "Bình", None, None, None)],
        "pub_book": [("B1", "t", "Văn học"), ("B2", "t", "Văn học"), ("B3", "t", "Văn học ")],
        "pub_author_book": [("A", "B1"), ("A", "B2"), ("B", "B3")],
        "pub_release": [("R1", "B1", T(2006, 1, 1), 1, "Trẻ", 1), ("R2", "B2", T(2006, 1, 1), 1, "Trẻ", 1),
                        ("R3", "B3", T(2006, 1, 1), 1, "Trẻ", 1)],
    })
    assert rows(pub.authors_by_genre_publisher(spark, d), "author_id", "phone") == [("A", "0903")]


def test_release_rules(spark, scratch):
    d = write_tables(spark, scratch, {
        "pub_author": [("A", "An", None, None, T(2006, 5, 1, 8, 0)), ("B", "Bình", None, None, T(1950, 1, 1))],
        "pub_book": [("B1", "t", "Giáo khoa"), ("B2", "t", "Giáo khoa "), ("B3", "t", "Giáo khoa")],
        "pub_author_book": [("A", "B1"), ("B", "B1"), ("X", "B1")],
        "pub_release": [("R1", "B1", T(2006, 5, 1, 8, 0), 1, "giáo dục", 1), ("R2", "B2", T(2007, 1, 1), 1, "Kim Đồng", 1),
                        ("R3", "B3", T(2007, 1, 1), 1, None, 1), ("R4", "B3", T(2007, 1, 1), 1, "Giáo dục", 1)],
    })
    assert rows(pub.rule_release_after_birth(spark, d), "release_id", "author_id") == [("R1", "A")]
    assert rows(pub.rule_genre_exclusive_publisher(spark, d), "release_id") == [("R1",)]


def fleet_tables(spark, folder, vehicles, trips, departments=None, staff=None):
    return write_tables(spark, folder, {
        "fleet_department": departments or [("D1", "Nội thành", "E1"), ("D2", "Ngoại thành", "E1")],
        "fleet_employee": staff or [("E1", "Hà", None, 4.5, "D1"), ("E2", "Lan", None, 3.0, "D1"),
                                    ("E3", "Minh", None, 3.0, "D2"), ("E4", "Tú", None, 3.0, "D9")],
        "fleet_vehicle": vehicles,
        "fleet_assignment": trips,
    })


def trip(i, emp, veh, batch=1):
    return (f"T{i}", emp, veh, T(2006, 1, 1), T(2006, 1, 2), "Huế", batch)


def test_drivers_need_make_and_seats_on_one_vehicle(spark, scratch):
    d = fleet_tables(spark, scratch, [("V1", "Ford", 4, 2007), ("V2", "Toyota", 7, 2007), ("V3", "Toyota", 4, 2007)],
                     [trip(1, "E1", "V1"), trip(2, "E1", "V2"), trip(3, "E2", "V3")])
    assert rows(fleet.drivers_by_department_vehicle(spark, d), "employee_id") == [("E2",)]


def test_division_by_vehicle_and_by_make(spark, scratch):
    d = fleet_tables(spark, scratch + "/a", [("V1", "Toyota", 4, 2007), ("V2", "Toyota", 4, 2007)],
                     [trip(1, "E1", "V1"), trip(2, "E1", "V1")])
    assert rows(fleet.heads_driving_all_vehicles(spark, d), "employee_id") == []
    assert rows(fleet.heads_driving_all_makes(spark, d), "employee_id") == [("E1",), ("E1",)]
    d = fleet_tables(spark, scratch + "/b", [], [trip(1, "E2", "V1")])
    assert rows(fleet.heads_driving_all_vehicles(spark, d), "employee_id") == [("E1",), ("E1",)]


def test_fewest_make_trips_per_department(spark, scratch):
    staff = [("E1", "a", None, 1.0, "D1"), ("E2", "b", None, 1.0, "D1"), ("E3", "c", None, 1.0, "D1"),
             ("E4", "d", None, 1.0, "D1"), ("E5", "e", None, 1.0, None)]
    trips = [trip(1, "E2", "V1"), trip(2, "E3", "V1"), trip(3, "E4", "V1"), trip(4, "E4", "V1"), trip(5, "E4", "V1"),
             trip(6, "E1", "V2"), trip(7, "E5", "V1")]
    d = fleet_tables(spark, scratch, [("V1", "Toyota", 4, 2007), ("V2", "Ford", 4, 2007)], trips, staff=staff)
    got = rows(fleet.least_make_drivers_per_department(spark, d), "dept_id", "employee_id", "assignment_count")
    assert got == [("D1", "E2", 1), ("D1", "E3", 1)]


def test_department_make_rule_exact_and_relaxed(spark, scratch):
    depts = [("D1", "Ngoại thành", None), ("D2", "ngoại thành ", None), ("D3", "Ngoai thanh", None),
             ("D4", "Ngoại thành", None)]
    staff = [("E1", "a", None, 1.0, "D1"), ("E2", "b", None, 1.0, "D2"), ("E3", "c", None, 1.0, "D3"),
             ("E4", "d", None, 1.0, "D4"), ("E5", "e", None, 1.0, "D9")]
    vehicles = [("V1", "Ford", 4, 2007), ("V2", "TOYOTA ", 4, 2007), ("V3", None, 4, 2007)]
    trips = [trip(1, "E1", "V1"), trip(2, "E1", "V2"), trip(3, "E1", "V3"), trip(4, "E2", "V1"),
             trip(5, "E3", "V1"), trip(6, "E4", "V1"), trip(7, "E5", "V1")]
    d = fleet_tables(spark, scratch, vehicles, trips, departments=depts, staff=staff)
    assert rows(fleet.rule_department_make(spark, d), "assignment_id") == [("T1",), ("T2",)]
    assert rows(fleet.rule_department_make_relaxed(spark, d), "assignment_id") == [("T1",), ("T4",), ("T6",)]


def test_make_min_year(spark, scratch):
    d = fleet_tables(spark, scratch, [("V1", "Toyota", 4, 2005), ("V2", "Toyota", 4, 2006), ("V3", "Toyota", 4, None),
                                      ("V4", "Ford", 4, 1999), ("V5", "TOYOTA", 4, 1999)], [])
    assert rows(fleet.rule_make_min_year(spark, d), "vehicle_id") == [("V1",)]


def lib_tables(spark, folder, rentals, lines, books=None, readers=None):
    return write_tables(spark, folder, {
        "lib_reader": readers or [("R1", "An", None, None, None), ("R2", "Bình", None, None, None)],
        "lib_book": books or [("S1", "X", "Tin học", None), ("S2", "X", "Tin học", None), ("S3", "Y", "Tin học", None)],
        "lib_rental": rentals,
        "lib_rental_line": lines,
    })


def test_calendar_days_not_24_hour_spans(spark, scratch):
    d = lib_tables(spark, scratch, [
        ("P1", "R1", T(2006, 3, 1, 23, 0), T(2006, 3, 12, 1, 0), 1, 1),
        ("P2", "R1", T(2006, 3, 1, 0, 0), T(2006, 3, 11, 23, 59), 1, 1),
        ("P3", "R1", T(2006, 3, 1), None, 1, 1),
        ("P4", "R1", T(2006, 3, 20), T(2006, 3, 1), 1, 1)], [])
    assert rows(lib.rule_max_rental_days(spark, d), "rental_id", "rental_days") == [("P1", 11)]


def test_header_lines_with_and_without_empty_slips(spark, scratch):
    rentals = [("P0", "R1", T(2006, 1, 1), None, 2, 1), ("P1", "R1", T(2006, 1, 1), None, 2, 1),
               ("P2", "R1", T(2006, 1, 1), None, 2, 1), ("P3", "R1", T(2006, 1, 1), None, 0, 1)]
    lines = [("P1", "S1", "I", 2), ("P2", "S1", "I", 2), ("P2", "S2", "I", 2), ("P2", "S3", "I", 2), ("P2", "S3", "D", 3)]
    d = lib_tables(spark, scratch, rentals, lines)
    assert rows(lib.rule_header_matches_lines(spark, d), "rental_id", "line_count") == [("P1", 1)]
    assert rows(lib.rule_header_matches_lines_with_empty(spark, d), "rental_id", "line_count") == [("P0", 0), ("P1", 1)]


def test_year_filter_and_title_pooling(spark, scratch):
    rentals = [("P1", "R1", T(2006, 12, 31, 23, 59), T(2007, 1, 2), 1, 1), ("P2", "R2", T(2007, 1, 1, 0, 0), None, 3, 1),
               ("P3", "R2", T(2007, 5, 1), None, 3, 1), ("P4", "R1", T(2008, 6, 1), None, 2, 1)]
    lines = [("P1", "S1", "I", 2), ("P2", "S1", "I", 2), ("P2", "S2", "I", 2), ("P2", "S3", "I", 2),
             ("P3", "S2", "I", 2), ("P3", "S3", "I", 2), ("P4", "S3", "I", 2)]
    d = lib_tables(spark, scratch, rentals, lines)
    assert rows(lib.readers_by_genre_year(spark, d), "reader_id") == [("R2",)]
    assert rows(lib.top_titles_per_genre(spark, d), "genre", "title", "rental_count") == [("Tin học", "X", 4)]


def test_readers_tie_at_zero_when_genres_are_null(spark, scratch):
    books = [("S1", "X", None, None)]
    d = lib_tables(spark, scratch, [("P1", "R1", T(2006, 1, 1), None, 1, 1), ("P2", "R2", T(2006, 1, 1), None, 1, 1)],
                   [("P1", "S1", "I", 2), ("P2", "S1", "I", 2)], books=books)
    assert rows(lib.readers_most_genres(spark, d), "reader_id", "genre_count") == [("R1", 0), ("R2", 0)]


def media_tables(spark, folder, customers, parts, orders_, lines):
    return write_tables(spark, folder, {"customer": customers, "part": parts, "orders": orders_, "lineitem": lines})


def order(key, cust, day=1):
    return (key, cust, "O", 1.0, T(2006, 1, day), "1")


def line(o, p):
    return (o, p, 1, 1, 1.0, 1.0, 0.0, 0.0, "N", "O", T(2006, 2, 1))


def test_media_rules_and_questions(spark, scratch):
    customers = [(1, "An", 1, 9000.0, "x"), (2, "Bình", 1, 10.0, "x"), (3, "Chi", 1, -5.0, "x"), (4, "Dũng", 1, 100.0, "x")]
    parts = [(10, "p", "b", "phim tình cảm", 1, 1.0), (11, "p", "b", "ca nhac", 1, 1.0), (12, "p", "b", "ECONOMY", 1, 1.0)]
    # order keys chosen so quantity = 1 + key % 7: key 5 -> 6 items, key 2 -> 3 items, key 3 -> 4 items
    orders_ = [order(5, 1), order(12, 2), order(19, 3), order(2, 4), order(3, 2, day=2)]
    lines = [line(2, 10), line(3, 10), line(3, 11), line(5, 12)]
    d = media_tables(spark, scratch, customers, parts, orders_, lines)
    assert rows(media.rule_bulk_needs_vip(spark, d), "rental_id") == [(12,)]
    assert rows(media.rule_genre_in_domain(spark, d), "item_id") == [(11,)]
    assert rows(media.customers_by_genre_quantity(spark, d), "customer_id") == [(2,)]
    assert rows(media.top_vip_customers(spark, d), "customer_id", "total_quantity") == [(1, 6)]
    final = rows(media.media_rental_guarded_apply(spark, d), "rental_id", "batch_date")
    assert final == [(3, dt.date(2006, 1, 2))]


def test_orders_without_lines_keeps_null_keys(spark, scratch):
    d = media_tables(spark, scratch, [], [], [order(1, 1), (None, 2, "O", 1.0, T(2006, 1, 1), "1"), order(3, 1)],
                     [line(1, 10)])
    assert rows(orders.orders_without_lines(spark, d), "o_custkey") == [(1,), (2,)]


def test_decimal_and_minute_conformance(spark):
    df = spark.createDataFrame(
        [("2.345", 2.345), ("5.", 99.995), ("", -0.005), ("0903 123", 12.0), ("-0.005", None), (".5", 4.915)],
        "t string, x double",
    )
    value, issue = conform_text_decimal(F.col("t"), 10, 2)
    raw, dvalue, dissue = conform_double_decimal(F.col("x"), 4, 2)
    got = df.select(value.alias("v"), issue.alias("i"), raw.alias("r"), dvalue.alias("dv"), dissue.alias("di")).collect()
    assert [(r.v, r.i) for r in got] == [
        (Decimal("2.35"), None), (Decimal("5.00"), None), (None, "not_a_number"), (None, "not_a_number"),
        (Decimal("-0.01"), None), (Decimal("0.50"), None)]
    assert [(r.r, r.dv, r.di) for r in got] == [
        ("2.345", Decimal("2.35"), None), ("99.995", None, "overflow"), ("-0.005", Decimal("-0.01"), None),
        ("12.0", Decimal("12.00"), None), (None, None, None), ("4.915", Decimal("4.92"), None)]
    ts = spark.createDataFrame([(T(2006, 1, 1, 10, 0, 30),), (T(2006, 1, 1, 10, 0, 29, 999999),), (T(1899, 12, 31, 23, 59, 31),)],
                               "t timestamp_ntz")
    got = [r[0] for r in ts.select(round_to_minute(F.col("t"))).collect()]
    assert got == [T(2006, 1, 1, 10, 1), T(2006, 1, 1, 10, 0), T(1900, 1, 1, 0, 0)]


def test_batch_outcomes_agree_with_rejection_report(spark, data_root):
    from relgate.plans import batches

    data_dir = f"{data_root}/sf0.001"
    outcomes = {r.table_name: r for r in batches.feed_batch_outcomes(spark, data_dir).collect()}
    report = batches.feed_rejected_batches(spark, data_dir)
    rejected = {r[0]: r[1] for r in report.groupBy("table_name").agg(F.count_distinct("batch_id")).collect()}
    assert {k: v.rejected_batches for k, v in outcomes.items()} == {k: rejected.get(k, 0) for k in outcomes}
    assert all(0 < v.final_rows and v.rejected_batches < v.batches for v in outcomes.values())


def test_top_customers_count_lines_and_keep_ties(spark, scratch):
    order = lambda key, customer: (key, customer, None, None, T(2006, 1, 1), None)
    line = lambda key, part, number: (key, part, 1, number, 1.0, 1.0, 0.0, 0.0, None, None, T(2006, 1, 2))
    d = write_tables(spark, scratch, {
        "customer": [(1, "Ann", 1, 0.0, None), (2, "Bao", 1, 0.0, None), (3, "Chi", 1, 0.0, None)],
        "part": [(10, "a", None, "STEEL", 1, 1.0), (11, "b", None, "STEEL", 1, 1.0), (12, "c", None, "TIN", 1, 1.0),
                 (13, "d", None, "ECONOMY", 1, 1.0)],
        "orders": [order(1, 1), order(2, 1), order(3, 2), order(4, 3), order(5, 99)],
        # Customer 1 rents two steel items in two orders, and one of them twice in one order, which is one line.
        "lineitem": [line(1, 10, 1), line(1, 10, 2), line(2, 11, 1), line(3, 10, 1), line(3, 11, 2), line(4, 10, 1),
                     line(4, 12, 2), line(4, 13, 3), line(5, 12, 1), line(5, 10, 2), line(6, 12, 1)],
    })
    got = rows(media.top_customers_per_genre(spark, d), "genre", "customer_id", "name", "rental_count")
    assert got == [("STEEL", 1, "Ann", 2), ("STEEL", 2, "Bao", 2), ("TIN", 3, "Chi", 1)]
