"""Typed loads: extracts read with their declared schema, conformed and
written into a domain namespace, with the rows a key cannot store set aside.

Written tables carry the declared types (exact decimals, minute timestamps)
and a ``conform_flags`` column listing every value flagged while conforming
(``column:issue``). Quarantined rows keep their raw values and a ``reason``.
Counts are taken from the written tables themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.functions.dates import outside_minute_range, round_to_minute
from relgate.plans.conform import SPECS, decimal_value, width_flag
from relgate.plans.fleet import old_make
from relgate.session import run_dir
from relgate.sources.sinks import write_table
from relgate.sources.tables import RAW_SCHEMAS, TABLE_KEYS, load

DOMAIN_TABLES = {
    "pub": ["pub_author", "pub_book", "pub_author_book"],
    "fleet": ["fleet_department", "fleet_employee", "fleet_vehicle"],
    "lib": ["lib_reader", "lib_book"],
}


def split_by_key(df: DataFrame, keys: list[str], keep_one_copy: bool = False) -> tuple[DataFrame, DataFrame]:
    """(storable rows, quarantined rows with ``reason``).

    A NULL key part gives 'null_key'. A shared key gives 'duplicate_key' for
    every row carrying it; with ``keep_one_copy`` (a key that is the whole
    row) one copy is kept and the others become one 'duplicate_copy' row.
    ``copies`` says how many rows each quarantined row stands for.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    one = F.lit(1).cast("long")
    nulls = df.where(any_null).withColumns({"reason": F.lit("null_key"), "copies": one})
    rest = df.where(~any_null)
    if keep_one_copy:
        # The key is the whole row: keep one copy, set the extra copies aside.
        counted = rest.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        extra = counted.where(F.col("_n") > 1).withColumns({"reason": F.lit("duplicate_copy"), "copies": F.col("_n") - 1})
        return counted.drop("_n"), nulls.unionByName(extra.drop("_n"))
    shared = rest.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    aside = nulls.unionByName(rest.join(shared, list(keys), "left_semi").withColumns({"reason": F.lit("duplicate_key"), "copies": one}))
    return rest.join(shared, list(keys), "left_anti"), aside


def conformed(df: DataFrame, name: str) -> DataFrame:
    """Values converted to their declared types plus the list of flags raised.

    Flags are computed from the raw values in the same projection.
    """
    spec = SPECS[name]
    flags: list[Column] = []
    cols: list[Column] = []
    for col in df.columns:
        if col in spec.decimals:
            precision, scale = spec.decimals[col]
            _, value, issue = decimal_value(df, col, precision, scale)
            flags.append(F.when(issue.isNotNull(), F.concat(F.lit(f"{col}:"), issue)))
            cols.append(value.cast(f"decimal({precision},{scale})").alias(col))
        elif col in spec.minutes:
            rounded = round_to_minute(F.col(col))
            flags.append(F.when(F.coalesce(outside_minute_range(rounded), F.lit(False)), F.lit(f"{col}:out_of_range")))
            cols.append(rounded.alias(col))
        else:
            if col in spec.widths:
                flags.append(F.when(width_flag(col, spec.widths[col]), F.lit(f"{col}:over_width")))
            cols.append(F.col(col))
    flag_list = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    return df.select(*cols, flag_list.alias("conform_flags"))


def load_domain(
    spark: SparkSession, data_dir: str, domain: str, namespace_dir: str, extra_quarantine: dict | None = None
) -> DataFrame:
    """Load, conform and write the domain's extracts; one summary row per table."""
    summaries = []
    for name in DOMAIN_TABLES[domain]:
        raw = load(spark, data_dir, name, RAW_SCHEMAS[name])
        keep, quarantined = split_by_key(raw, TABLE_KEYS[name], keep_one_copy=(name == "pub_author_book"))
        if extra_quarantine and name in extra_quarantine:
            rule_name, breaks = extra_quarantine[name]
            broken = F.coalesce(breaks, F.lit(False))
            quarantined = quarantined.unionByName(keep.where(broken).withColumns({"reason": F.lit(rule_name), "copies": F.lit(1).cast("long")}))
            keep = keep.where(~broken)
        written = write_table(conformed(keep, name), f"{namespace_dir}/{name}")
        aside = write_table(quarantined, f"{namespace_dir}/_quarantine/{name}")
        w = written.agg(
            F.count(F.lit(1)).alias("rows_written"),
            F.count(F.when(F.size("conform_flags") > 0, F.lit(1))).alias("rows_flagged"),
        )
        q = aside.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_quarantined"))
        summaries.append(
            w.crossJoin(q).crossJoin(raw.agg(F.count(F.lit(1)).alias("rows_read"))).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                "rows_written",
                "rows_quarantined",
                "rows_flagged",
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def pub_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed publishing tables (authors, books, links) in a ``pub`` namespace."""
    return load_domain(spark, data_dir, "pub", f"{run_dir(spark, 'pub_load_tables')}/pub")


def fleet_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dispatch tables; vehicles breaking the make/year check are set aside."""
    return load_domain(
        spark,
        data_dir,
        "fleet",
        f"{run_dir(spark, 'fleet_load_tables')}/fleet",
        {"fleet_vehicle": ("rule_make_min_year", old_make(F.col("make"), F.col("build_year")))},
    )


def lib_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rental reference tables (readers, books) in a ``lib`` namespace."""
    return load_domain(spark, data_dir, "lib", f"{run_dir(spark, 'lib_load_tables')}/lib")
