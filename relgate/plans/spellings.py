"""One spelling for each genre, publisher, department and make.

Rules and questions compare text exactly. Where extracts spell a value in several ways, they are
brought to one spelling first, so that nothing escapes an exact comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgate.functions.text import fold, fold_text
from relgate.plans import fleet, lib, pub
from relgate.session import run_dir
from relgate.sources.sinks import write_table
from relgate.sources.tables import load, table_path

CATEGORIES = {
    "pub_book": ["genre"],
    "pub_release": ["publisher"],
    "fleet_department": ["dept_name"],
    "fleet_vehicle": ["make"],
    "lib_book": ["genre", "publisher"],
}

# The spellings that rules and questions ask for.
KNOWN = [
    pub.LITERATURE, pub.TEXTBOOK, pub.YOUTH_PUBLISHER, pub.EDUCATION_PUBLISHER,
    fleet.URBAN, fleet.SUBURBAN, fleet.MAKE, lib.COMPUTING,
]


def other_spellings(tables: dict[str, DataFrame], categories: dict[str, list[str]], known: list[str]) -> DataFrame:
    """Values that aren't the preferred spelling, with that spelling and the number of rows that hold them.

    Spellings of one value differ only in letter case, Unicode composition or trailing blanks. Preferred is
    the one in ``known``, else the most frequent in its column, the first in code-point order if several are.
    """
    counts = [
        tables[name].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
        for name, columns in categories.items()
        for column in columns
    ]
    values = reduce(DataFrame.unionByName, counts).withColumn("folded", fold(F.col("value")))
    listed = F.create_map(*(F.lit(text) for spelling in known for text in (fold_text(spelling), spelling)))
    same = Window.partitionBy("table_name", "column_name", "folded").orderBy(F.desc("row_count"), "value")
    preferred = F.coalesce(F.try_element_at(listed, F.col("folded")), F.first("value").over(same))
    return values.withColumn("preferred", preferred).where("value != preferred").select(
        "table_name", "column_name", "value", "preferred", "row_count"
    )


def respelled(table: DataFrame, spellings: DataFrame, column: str) -> DataFrame:
    """``table`` with every ``value`` of ``spellings`` in ``column`` replaced by its ``preferred`` one."""
    names = spellings.select(F.col("value").alias("_value"), F.col("preferred").alias("_preferred"))
    joined = table.join(names, F.col(column) == F.col("_value"), "left")
    return joined.withColumn(column, F.coalesce("_preferred", column)).select(*table.columns)


def conform_category_spellings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the tables with one spelling per category value, and list the spellings that were replaced.

    The tables go to ``root`` (a fresh folder unless given), named as extracts are, so jobs can read them there.
    """
    root = root or run_dir(spark, "conform_category_spellings")
    tables = {name: load(spark, data_dir, name) for name in CATEGORIES}
    found = write_table(other_spellings(tables, CATEGORIES, KNOWN), f"{root}/_spellings")
    for name, columns in CATEGORIES.items():
        table = tables[name]
        for column in columns:
            table = respelled(table, found.where((F.col("table_name") == name) & (F.col("column_name") == column)), column)
        write_table(table, table_path(root, name))
    return found
