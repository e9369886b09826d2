"""Write small hand-made tables where the plans expect their extracts."""

from __future__ import annotations

from relgate.sources.tables import RAW_SCHEMAS


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``RAW_SCHEMAS`` (empty unless given) under ``folder``."""
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
