"""Ingest of JSON objects with a fixed schema that loses no field.

Feeds drift: a field is renamed, or a number arrives as text.  What the schema
has no place for is kept in ``_rescued_data``, so it can be repaired later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.session import work_path
from platewise.sources.feeds import APP_USER_CHANGES_SCHEMA, stream_path
from platewise.streaming.runner import run_to_end, start_file_sink

TEXT = StructType().add("value", "string")
USER_EVENT_SCHEMA = StructType([field for field in APP_USER_CHANGES_SCHEMA.fields if field.name != "user_identifier"])


def parse_and_rescue(lines: DataFrame, schema: StructType) -> DataFrame:
    """The fields of ``schema`` from JSON objects in ``value``, plus ``_rescued_data``, the source file and the load time.

    ``_rescued_data`` is a JSON object, names sorted, of fields that are not in
    the schema or whose value does not fit it; null if there are none.  Names
    compare exactly.  A line that is no JSON object is kept there as it is.
    """
    fields = F.from_json("value", "map<string, variant>")
    parsed = lines.select("value", F.from_json("value", schema).alias("known"), fields.alias("fields"), F.col(
        "_metadata.file_path").alias("source_file"))
    misfits = [F.when(F.col(f"known.`{name}`").isNull(), F.lit(name)) for name in schema.names]
    fitting = F.array_except(F.array(*map(F.lit, schema.names)), F.array_compact(F.array(*misfits)))
    names = F.array_sort(F.array_except(F.map_keys("fields"), fitting))
    # A known field that is null in the object as well has lost nothing.
    names = F.filter(names, lambda name: ~(F.is_variant_null(F.col("fields")[name]) & name.isin(schema.names)))
    rescued = F.to_json(F.map_from_arrays(names, F.transform(names, lambda name: F.col("fields")[name])))
    return parsed.select(
        *(F.col(f"known.`{name}`").alias(name) for name in schema.names),
        F.when(F.col("fields").isNull(), F.col("value")).when(F.size(names) > 0, rescued).alias("_rescued_data"),
        "source_file", F.current_timestamp().alias("ingestion_timestamp"))


def ingest_user_events(spark: SparkSession, feed: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append new user change events (files of JSON lines in ``feed``) to ``root``/bronze_users and return that table."""
    root = root or work_path(spark, "user_events")
    rows = parse_and_rescue(stream_path(spark, feed, TEXT, "text", max_files_per_trigger), USER_EVENT_SCHEMA)
    run_to_end(start_file_sink(rows, f"{root}/bronze_users", f"{root}/_checkpoint"))
    return spark.read.schema(rows.schema).parquet(f"{root}/bronze_users")
