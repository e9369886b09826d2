"""Moving double-booked trips to vehicles that are free."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.functions.dates import elapsed_micros, ntz
from relgate.operators.rebooking import keep_disjoint, rebook
from relgate.plans.fleet import completed_trips, current_assignments
from relgate.session import run_dir
from relgate.sources.sinks import write_table
from relgate.sources.tables import load
from relgate.sources.versions import TableVersions

# Most trips are shorter than this; longer ones are placed in wider stretches of time.
WEEK = 7 * 86_400_000_000


def fleet_rebook_trips(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Trips that can't keep their vehicle, and the free one of the same make and seats they get, if any.

    Trips keep their vehicle in the order in which they return, unless they clash with one that kept it before.
    Publishes two tables at ``root`` (a fresh folder unless given): ``fleet_assignment``, the current trips with
    their new vehicles, and ``set_aside``, the trips for which no vehicle is free.
    """
    work = run_dir(spark, "fleet_rebook_trips")
    vehicles = load(spark, data_dir, "fleet_vehicle").select(
        F.col("vehicle_id").alias("resource"), F.concat("make", F.lit("\n"), F.col("seats").cast("string")).alias("pool")
    )
    epoch = ntz(dt.datetime(2000, 1, 1))
    trips = completed_trips(spark, data_dir).select(
        F.col("assignment_id").alias("key"), F.col("vehicle_id").alias("resource"),
        elapsed_micros(epoch, F.col("departed_at")).alias("start"), elapsed_micros(epoch, F.col("returned_at")).alias("end"),
    )
    trips = write_table(trips.join(vehicles, "resource"), f"{work}/trips")
    kept = write_table(keep_disjoint(trips), f"{work}/kept")
    moving = trips.join(kept.select("key"), "key", "left_anti")
    found = rebook(moving, kept, vehicles, WEEK).select("key", F.col("resource").alias("new_vehicle_id"))
    moved = moving.join(found, "key", "left").select(
        F.col("key").alias("assignment_id"), F.col("resource").alias("vehicle_id"), "new_vehicle_id"
    )
    moved = write_table(moved, f"{work}/moved")

    current = current_assignments(spark, data_dir)
    columns = [F.coalesce("new_vehicle_id", c).alias(c) if c == "vehicle_id" else c for c in current.columns]
    homeless = moved.where("new_vehicle_id is null").select("assignment_id")
    booked = current.join(homeless, "assignment_id", "left_anti").join(moved.drop("vehicle_id"), "assignment_id", "left")
    tables = {"fleet_assignment": booked.select(*columns), "set_aside": current.join(homeless, "assignment_id", "left_semi")}
    TableVersions(spark, root or f"{work}/tables").publish(tables)
    return moved
