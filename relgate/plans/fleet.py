"""Vehicle dispatch: departments, employees, vehicles and the trip feed.

Rules: vehicles of the approved make must be built from the minimum year on,
and employees of the suburban department may only drive that make.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.functions.dates import calendar_days, elapsed_micros, ntz
from relgate.functions.text import fold, fold_text
from relgate.operators.guards import RowRule, apply_batches
from relgate.operators.integrity import Rule, audit_report, key_violation_rows, reference_violations
from relgate.operators.intervals import overlap_counts
from relgate.operators.relational import divide, group_leaders, having_match
from relgate.session import run_dir
from relgate.sources.feeds import latest_per_key
from relgate.sources.sinks import write_table
from relgate.sources.tables import load

# Domain literals: department names (urban, suburban), the approved make and
# its minimum build year, and the seat count asked about by the drivers query.
URBAN = "Nội thành"
SUBURBAN = "Ngoại thành"
MAKE = "Toyota"
MIN_YEAR = 2006
SEATS = 4
# Moment open trips are measured at, and how long a trip may stay out.
AS_OF = dt.datetime(2010, 1, 1)
MAX_OPEN_DAYS = 10

MESSAGES = {
    "pk_fleet_department": "department code missing or repeated",
    "pk_fleet_employee": "employee code missing or repeated",
    "pk_fleet_vehicle": "vehicle code missing or repeated",
    "fk_assignment_employee": "trip names an unknown employee",
    "fk_assignment_vehicle": "trip names an unknown vehicle",
    "rule_make_min_year": "vehicles of the approved make must be built from the minimum year on",
    "rule_department_make": "suburban department employees may only drive the approved make",
}


def current_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip feed merged to one row per assignment (highest batch wins)."""
    return latest_per_key(load(spark, data_dir, "fleet_assignment"), ["assignment_id"])


# ---- rules ----

def old_make(make_col: Column, year_col: Column, make: str = MAKE, year: int = MIN_YEAR) -> Column:
    """A vehicle of ``make`` built before ``year`` (NULL when either is unknown)."""
    return (make_col == F.lit(make)) & (year_col < F.lit(year))


def old_make_vehicles(vehicles: DataFrame, make: str = MAKE, year: int = MIN_YEAR) -> DataFrame:
    return vehicles.where(old_make(F.col("make"), F.col("build_year"), make, year))


def department_make_violations(
    trips: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    vehicles: DataFrame,
    dept: str = SUBURBAN,
    make: str = MAKE,
    relaxed: bool = False,
) -> DataFrame:
    """Trip rows giving an employee of department ``dept`` a vehicle of a
    non-NULL make other than ``make``.

    With ``relaxed`` the names are compared after NFC, case folding and
    trailing-blank removal (accents still count). Only the small dimension
    columns are folded; the trip feed is matched by semi joins on codes.
    """
    if relaxed:
        dept_match = fold(F.col("dept_name")) == F.lit(fold_text(dept))
        make_other = fold(F.col("make")) != F.lit(fold_text(make))
    else:
        dept_match = F.col("dept_name") == F.lit(dept)
        make_other = F.col("make") != F.lit(make)
    in_dept = having_match(
        employees.select("employee_id", "dept_id"), departments.where(dept_match).select("dept_id"), "dept_id"
    ).select("employee_id")
    other_make = vehicles.where(F.col("make").isNotNull() & make_other).select("vehicle_id")
    return having_match(having_match(trips, in_dept, "employee_id"), other_make, "vehicle_id")


def rule_make_min_year(spark: SparkSession, data_dir: str, make: str = MAKE, year: int = MIN_YEAR) -> DataFrame:
    """Vehicles of ``make`` built before ``year``."""
    return old_make_vehicles(load(spark, data_dir, "fleet_vehicle"), make, year).select("vehicle_id", "build_year")


def _department_make(spark: SparkSession, data_dir: str, dept: str, make: str, relaxed: bool) -> DataFrame:
    return department_make_violations(
        current_assignments(spark, data_dir),
        load(spark, data_dir, "fleet_employee"),
        load(spark, data_dir, "fleet_department"),
        load(spark, data_dir, "fleet_vehicle"),
        dept,
        make,
        relaxed,
    ).select("assignment_id")


def rule_department_make(spark: SparkSession, data_dir: str, dept: str = SUBURBAN, make: str = MAKE) -> DataFrame:
    """Current trips giving a suburban-department employee another make."""
    return _department_make(spark, data_dir, dept, make, relaxed=False)


def rule_department_make_relaxed(
    spark: SparkSession, data_dir: str, dept: str = SUBURBAN, make: str = MAKE
) -> DataFrame:
    """As ``rule_department_make``, ignoring case, trailing blanks and Unicode composition."""
    return _department_make(spark, data_dir, dept, make, relaxed=True)


# ---- questions ----

def drivers_by_department_vehicle(
    spark: SparkSession, data_dir: str, dept: str = URBAN, make: str = MAKE, seats: int = SEATS
) -> DataFrame:
    """Employees of department ``dept`` with a current trip in a vehicle of
    ``make`` with ``seats`` seats."""
    depts = load(spark, data_dir, "fleet_department").where(F.col("dept_name") == F.lit(dept)).select("dept_id")
    vehicles = (
        load(spark, data_dir, "fleet_vehicle")
        .where((F.col("make") == F.lit(make)) & (F.col("seats") == F.lit(seats)))
        .select("vehicle_id")
    )
    drivers = having_match(current_assignments(spark, data_dir).select("employee_id", "vehicle_id"), vehicles, "vehicle_id")
    employees = having_match(load(spark, data_dir, "fleet_employee"), depts, "dept_id")
    return having_match(employees, drivers.select("employee_id"), "employee_id").select("employee_id", "name")


def _head_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (department, employee) where the employee heads the department."""
    heads = load(spark, data_dir, "fleet_department").select("dept_id", F.col("head_id").alias("employee_id"))
    return heads.join(load(spark, data_dir, "fleet_employee").select("employee_id", "name"), "employee_id")


def heads_driving_all_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department heads assigned every vehicle of the fleet (one row per headed department)."""
    trips = current_assignments(spark, data_dir).select("employee_id", "vehicle_id")
    result = divide(_head_candidates(spark, data_dir), "employee_id", trips, "vehicle_id", load(spark, data_dir, "fleet_vehicle"))
    return result.select("employee_id", "name")


def heads_driving_all_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department heads who drove a vehicle of every make in the fleet."""
    vehicles = load(spark, data_dir, "fleet_vehicle").select("vehicle_id", "make")
    trips = current_assignments(spark, data_dir).select("employee_id", "vehicle_id").join(vehicles, "vehicle_id")
    result = divide(_head_candidates(spark, data_dir), "employee_id", trips, "make", vehicles)
    return result.select("employee_id", "name")


def least_make_drivers_per_department(spark: SparkSession, data_dir: str, make: str = MAKE) -> DataFrame:
    """Per employee department, the employees with the fewest trips in ``make``
    among those with at least one (ties kept)."""
    vehicles = load(spark, data_dir, "fleet_vehicle").where(F.col("make") == F.lit(make)).select("vehicle_id")
    counts = (
        having_match(current_assignments(spark, data_dir).select("employee_id", "vehicle_id"), vehicles, "vehicle_id")
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("assignment_count"))
    )
    staff = load(spark, data_dir, "fleet_employee").select("employee_id", "name", "dept_id")
    leaders = group_leaders(counts.join(staff, "employee_id"), ["dept_id"], "assignment_count", lowest=True)
    return leaders.select("dept_id", "employee_id", "name", "assignment_count")


def department_make_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and distinct drivers per exact (department name, vehicle make)."""
    trips = current_assignments(spark, data_dir).select("employee_id", "vehicle_id")
    staff = load(spark, data_dir, "fleet_employee").select("employee_id", "dept_id")
    depts = load(spark, data_dir, "fleet_department").select("dept_id", "dept_name")
    vehicles = load(spark, data_dir, "fleet_vehicle").select("vehicle_id", "make")
    joined = trips.join(staff, "employee_id").join(depts, "dept_id").join(vehicles, "vehicle_id")
    return joined.groupBy("dept_name", "make").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("employee_id").alias("drivers")
    )


def vehicle_usage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: current trips, completed trips and hours out on completed trips.

    Durations are summed as exact microseconds and converted to hours once.
    """
    trips = current_assignments(spark, data_dir).select("vehicle_id", "departed_at", "returned_at")
    done = (
        F.col("departed_at").isNotNull()
        & F.col("returned_at").isNotNull()
        & (F.col("returned_at") >= F.col("departed_at"))
    )
    per_vehicle = trips.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(done, F.lit(1))).alias("completed"),
        F.sum(F.when(done, elapsed_micros(F.col("departed_at"), F.col("returned_at")))).alias("_us"),
    )
    vehicles = load(spark, data_dir, "fleet_vehicle").select("vehicle_id")
    return vehicles.join(per_vehicle, "vehicle_id", "left").select(
        "vehicle_id",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce(F.col("completed"), F.lit(0)).cast("bigint").alias("completed"),
        (F.coalesce(F.col("_us"), F.lit(0)).cast("double") / F.lit(3_600_000_000.0)).alias("hours"),
    )


def completed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips with a known end after their start."""
    return current_assignments(spark, data_dir).where(F.col("returned_at") > F.col("departed_at"))


def fleet_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that overlap others of the same vehicle or the same driver, and how many they clash with.

    Departing at the very moment another trip returns is no clash.
    """
    shared = F.explode(
        F.array(
            F.struct(F.lit("vehicle").alias("resource"), F.col("vehicle_id").alias("resource_id")),
            F.struct(F.lit("employee").alias("resource"), F.col("employee_id").alias("resource_id")),
        )
    )
    trips = completed_trips(spark, data_dir).select("assignment_id", "departed_at", "returned_at", shared.alias("r"))
    trips = trips.select("r.*", "assignment_id", "departed_at", "returned_at").where(F.col("resource_id").isNotNull())
    hour = F.floor(elapsed_micros(ntz(dt.datetime(2000, 1, 1)), F.col("at")) / 3_600_000_000)
    counts = overlap_counts(trips, ["resource", "resource_id"], "assignment_id", "departed_at", "returned_at", hour)
    return counts.where(F.col("overlaps") > 0).select(
        "resource", "assignment_id", "resource_id", F.col("overlaps").alias("clash_count")
    )


# ---- audit and guarded application ----

def audit_rules(spark: SparkSession, data_dir: str, trips: DataFrame | None = None) -> list[Rule]:
    """Every rule of the domain; ``trips`` may pass an already merged trip table."""
    depts = load(spark, data_dir, "fleet_department")
    staff = load(spark, data_dir, "fleet_employee")
    vehicles = load(spark, data_dir, "fleet_vehicle")
    trips = trips if trips is not None else current_assignments(spark, data_dir)
    found = {
        "pk_fleet_department": key_violation_rows(depts, ["dept_id"]),
        "pk_fleet_employee": key_violation_rows(staff, ["employee_id"]),
        "pk_fleet_vehicle": key_violation_rows(vehicles, ["vehicle_id"]),
        "fk_assignment_employee": reference_violations(trips, "employee_id", staff, "employee_id"),
        "fk_assignment_vehicle": reference_violations(trips, "vehicle_id", vehicles, "vehicle_id"),
        "rule_make_min_year": old_make_vehicles(vehicles),
        "rule_department_make": department_make_violations(trips, staff, depts, vehicles),
    }
    return [Rule(name, MESSAGES[name], df) for name, df in found.items()]


def fleet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of every rule; the merged trip table is written once for all rules."""
    out = run_dir(spark, "fleet_audit")
    trips = write_table(current_assignments(spark, data_dir), f"{out}/current_assignments")
    report = write_table(audit_report(audit_rules(spark, data_dir, trips)), f"{out}/report")
    return report.select("rule", "violations")


def assignment_row_rules(spark: SparkSession, data_dir: str) -> list[RowRule]:
    """The rules a batch of trip statements must pass, judged row by row."""
    staff = load(spark, data_dir, "fleet_employee")
    depts = load(spark, data_dir, "fleet_department")
    vehicles = load(spark, data_dir, "fleet_vehicle")
    return [
        RowRule(
            "fk_assignment_employee",
            MESSAGES["fk_assignment_employee"],
            lambda feed: reference_violations(feed, "employee_id", staff, "employee_id"),
        ),
        RowRule(
            "fk_assignment_vehicle",
            MESSAGES["fk_assignment_vehicle"],
            lambda feed: reference_violations(feed, "vehicle_id", vehicles, "vehicle_id"),
        ),
        RowRule(
            "rule_department_make",
            MESSAGES["rule_department_make"],
            lambda feed: department_make_violations(feed, staff, depts, vehicles),
        ),
    ]


ASSIGNMENT_COLUMNS = ["assignment_id", "employee_id", "vehicle_id", "departed_at", "returned_at", "destination", "batch_id"]


def assignment_guarded_apply(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    feed = load(spark, data_dir, "fleet_assignment")
    return apply_batches(feed, "fleet_assignment", ["assignment_id"], assignment_row_rules(spark, data_dir), out_dir)


def fleet_assignment_guarded_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    final, _ = assignment_guarded_apply(spark, data_dir, run_dir(spark, "fleet_assignment_guarded_apply"))
    return final.select(*ASSIGNMENT_COLUMNS)


def fleet_assignment_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trip feed into its current state and write it."""
    merged = current_assignments(spark, data_dir).select(*ASSIGNMENT_COLUMNS)
    return write_table(merged, run_dir(spark, "fleet_assignment_current"))


def open_trips_overdue(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = MAX_OPEN_DAYS
) -> DataFrame:
    """Current trips still out at ``as_of`` for more than ``days`` calendar days."""
    moment = ntz(as_of)
    out = current_assignments(spark, data_dir).where(
        F.col("returned_at").isNull() & F.col("departed_at").isNotNull() & (F.col("departed_at") <= moment)
    )
    out = out.withColumn("days_out", calendar_days(F.col("departed_at"), moment))
    return out.where(F.col("days_out") > F.lit(days)).select("assignment_id", "employee_id", "vehicle_id", "days_out")
