"""Change how a stored table is partitioned while it stays readable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OLD, NEW, MOVED, DONE = "old_layout", "new_layout", "moved", "moved_parts"


class RegroupedTable:
    """A table at ``path`` that goes from one folder per ``part`` to one per part and group of keys.

    ``part_rule`` is the SQL expression of the part, such as a row's month; a
    row's ``group`` is a hash of its ``key``.  New rows are stored in the new
    layout at once, and old parts move to it one by one.  A moved part counts
    only once its name is listed in a table of moved parts, so a move that
    stopped halfway is not seen and can be repeated.  The old files of moved
    parts are no longer read; deleting them is left to the table's owner.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: str, part_rule: str,
                 group: str, key: str, groups: int = 4):
        self.spark, self.path, self.schema, self.groups = spark, path, schema, groups
        self.part, self.part_rule, self.group, self.key = part, F.expr(part_rule).alias(part), group, key

    def _group_of(self, key) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(self.groups)).cast("int")

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self.part_rule, self._group_of(F.col(self.key)).alias(self.group))

    def _save(self, rows: DataFrame, folder: str, by: Sequence[str], mode: str = "append") -> None:
        rows.hint("rebalance", *by).write.mode(mode).option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*by).parquet(f"{self.path}/{folder}")

    def _read(self, folder: str, without: Sequence[str] = ()) -> DataFrame:
        schema = self._laid_out(self.spark.createDataFrame([], self.schema)).drop(*without).schema
        return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")

    def write_old(self, rows: DataFrame) -> None:
        """Start the table with ``rows`` in the old layout."""
        laid = self._laid_out(rows)
        self._save(laid.drop(self.group), OLD, [self.part], "errorifexists")
        for folder in (NEW, MOVED):
            self._save(laid.limit(0), folder, [self.part, self.group])
        laid.select(self.part).limit(0).write.parquet(f"{self.path}/{DONE}")

    def append(self, rows: DataFrame) -> None:
        """Add rows, of whatever part, in the new layout."""
        self._save(self._laid_out(rows), NEW, [self.part, self.group])

    def moved_parts(self) -> list:
        return [row[0] for row in self.spark.read.parquet(f"{self.path}/{DONE}").distinct().collect()]

    def parts_to_move(self) -> list:
        """Parts that are still read from the old layout, in order; rows without a part stay there."""
        found = self._read(OLD, [self.group]).where(F.col(self.part).isNotNull()).select(self.part).distinct().collect()
        return sorted({row[0] for row in found} - set(self.moved_parts()))

    def move(self, part) -> None:
        """Move one part to the new layout; moving it again changes nothing."""
        if part not in self.moved_parts():
            rows = self._read(OLD, [self.group]).where(F.col(self.part) == F.lit(part))
            self._save(self._laid_out(rows.drop(self.part)), MOVED, [self.part, self.group], "overwrite")
            rows.select(self.part).limit(1).write.mode("append").parquet(f"{self.path}/{DONE}")

    def rows(self, keys: Sequence | None = None) -> DataFrame:
        """The table from both layouts, or only its rows with one of ``keys``.

        Filters on the part skip the folders of other parts, and ``keys`` those of other groups.
        """
        moved = F.coalesce(F.col(self.part).isin(self.moved_parts()), F.lit(False))
        old = self._read(OLD, [self.group]).where(~moved).withColumn(self.group, self._group_of(F.col(self.key)))
        table = old.unionByName(self._read(NEW)).unionByName(self._read(MOVED).where(moved))
        if keys is None:
            return table
        known = [F.lit(key) for key in keys if key is not None]
        return table.where(F.col(self.group).isin([self._group_of(key) for key in known]) & F.col(self.key).isin(known))
