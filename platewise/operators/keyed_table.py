"""Stored tables in which single keys can be found, changed and deleted cheaply.

Rows are dealt over folders by a hash of their key and sorted by it within each
file.  Looking up some keys reads only their folders, and there the files'
statistics and Bloom filters skip most row groups.  Changing or deleting rows
rewrites only the folders that hold some; the files of all others stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

FOLDER, PRESENT, NAMED = "key_folder", "row_present", "key_named"


class KeyedTable:
    """The table of ``schema`` at ``path``, dealt by ``key``: a column or an SQL expression.

    ``folders`` cannot change once the table is written; choose it so that a
    folder holds some gigabytes.  Rows without a key are found by no lookup.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, folders: int = 64):
        self.spark, self.path, self.schema, self.key, self.folders = spark, path, schema, key, folders

    def _folder(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.folders)).cast("int")

    def _save(self, rows: DataFrame) -> None:
        """Replace the folders that ``rows`` have; one with a very frequent key is written by several tasks."""
        laid = rows.hint("rebalance", FOLDER).sortWithinPartitions(FOLDER, F.expr(self.key))
        writer = laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if self.key in self.schema.names:
            writer = writer.option(f"parquet.bloom.filter.enabled#{self.key}", "true")
        writer.partitionBy(FOLDER).parquet(self.path)

    def _stored(self) -> DataFrame:
        schema = StructType(self.schema.fields[:]).add(PRESENT, BooleanType()).add(FOLDER, IntegerType())
        return self.spark.read.schema(schema).parquet(self.path)

    def write(self, rows: DataFrame) -> KeyedTable:
        """Store all rows of a new table."""
        self._save(rows.select(*self.schema.names, F.lit(True).alias(PRESENT), self._folder(F.expr(self.key)).alias(FOLDER)))
        return self

    def rows(self) -> DataFrame:
        return self._stored().where(PRESENT).select(*self.schema.names)

    def find(self, keys: Sequence) -> DataFrame:
        """All rows whose key equals one of ``keys``; null equals nothing."""
        known = [F.lit(key) for key in keys if key is not None]
        there = F.col(FOLDER).isin([self._folder(key) for key in known]) & F.expr(self.key).isin(known)
        return self._stored().where(there & F.col(PRESENT)).select(*self.schema.names)

    def update(self, keys: DataFrame, values: dict[str, Column]) -> int:
        """Set columns in all rows with one of ``keys`` (a one-column frame); returns the number of folders rewritten.

        The key itself can be cleared but not set to another value.
        """
        return self._rewrite(keys, lambda rows: rows.withColumns({
            name: F.when(F.col(NAMED), value).otherwise(F.col(name)) for name, value in values.items()}))

    def delete(self, keys: DataFrame) -> int:
        """Delete all rows with one of ``keys`` (a one-column frame); returns the number of folders rewritten."""
        return self._rewrite(keys, lambda rows: rows.where(~F.col(NAMED)))

    def _rewrite(self, keys: DataFrame, change) -> int:
        wanted = keys.toDF("wanted_key").where("wanted_key IS NOT NULL").distinct()
        same = F.expr(self.key) == F.col("wanted_key")
        holding = self._stored().where(PRESENT).join(wanted, same, "left_semi").select(FOLDER).distinct()
        folders = [row[FOLDER] for row in holding.collect()]  # at most ``folders`` numbers
        if folders:
            rows = self._stored().where(F.col(FOLDER).isin(folders) & F.col(PRESENT)).join(wanted, same, "left").withColumn(
                NAMED, F.col("wanted_key").isNotNull())
            # A row that is not present keeps a folder that loses all others from staying as it was.
            marks = self.spark.createDataFrame([(folder, False) for folder in folders], f"{FOLDER} int, {PRESENT} boolean")
            self._save(change(rows).drop("wanted_key", NAMED).unionByName(marks, allowMissingColumns=True))
        return len(folders)
