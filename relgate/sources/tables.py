"""Explicit schemas for the raw extracts, and loading them by name.

Extracts are stored as Parquet, one file or folder per table, named
``<table>.parquet`` under a data folder. Reading always supplies the schema,
so nothing is inferred and a column of the wrong type fails fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# Raw extracts as they arrive: codes and free text are strings, times carry no zone.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "pub_author": _schema(("author_id", S), ("name", S), ("address", S), ("phone", S), ("born_at", TS)),
    "pub_book": _schema(("book_id", S), ("title", S), ("genre", S)),
    "pub_author_book": _schema(("author_id", S), ("book_id", S)),
    "pub_release": _schema(
        ("release_id", S), ("book_id", S), ("released_at", TS), ("quantity", I), ("publisher", S), ("batch_id", L)
    ),
    "fleet_department": _schema(("dept_id", S), ("dept_name", S), ("head_id", S)),
    "fleet_employee": _schema(("employee_id", S), ("name", S), ("hired_at", TS), ("pay_factor", D), ("dept_id", S)),
    "fleet_vehicle": _schema(("vehicle_id", S), ("make", S), ("seats", I), ("build_year", I)),
    "fleet_assignment": _schema(
        ("assignment_id", S), ("employee_id", S), ("vehicle_id", S), ("departed_at", TS),
        ("returned_at", TS), ("destination", S), ("batch_id", L),
    ),
    "lib_reader": _schema(("reader_id", S), ("name", S), ("born_at", TS), ("address", S), ("phone", S)),
    "lib_book": _schema(("book_id", S), ("title", S), ("genre", S), ("publisher", S)),
    "lib_rental": _schema(
        ("rental_id", S), ("reader_id", S), ("rented_at", TS), ("returned_at", TS), ("declared_count", I), ("batch_id", L)
    ),
    "lib_rental_line": _schema(("rental_id", S), ("book_id", S), ("change", S), ("batch_id", L)),
    "lib_delete": _schema(("key_value", S), ("table_name", S), ("batch_id", L)),
    # Shared order tables that the tape and disc rental domain is derived from.
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S)),
    "supplier": _schema(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D)),
    "part": _schema(
        ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I), ("p_retailprice", D)
    ),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
        ("o_orderdate", TS), ("o_orderpriority", S),
    ),
    "lineitem": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", D),
        ("l_extendedprice", D), ("l_discount", D), ("l_tax", D), ("l_returnflag", S), ("l_linestatus", S),
        ("l_shipdate", TS),
    ),
}

# A later delivery has the columns of the feed that it continues.
RAW_SCHEMAS |= {f"{name}_next": RAW_SCHEMAS[name] for name in ("lib_rental", "lib_rental_line")}

# The first column of each keyed extract, and the composite key of the link tables.
TABLE_KEYS: dict[str, list[str]] = {
    "pub_author": ["author_id"],
    "pub_book": ["book_id"],
    "pub_author_book": ["author_id", "book_id"],
    "pub_release": ["release_id"],
    "fleet_department": ["dept_id"],
    "fleet_employee": ["employee_id"],
    "fleet_vehicle": ["vehicle_id"],
    "fleet_assignment": ["assignment_id"],
    "lib_reader": ["reader_id"],
    "lib_book": ["book_id"],
    "lib_rental": ["rental_id"],
    "lib_rental_line": ["rental_id", "book_id"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` with its declared schema.

    Column pruning and filters placed on the result reach the Parquet scan.
    """
    schema = schema if schema is not None else RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def load_many(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in names}
