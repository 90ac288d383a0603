"""Data-quality operators: expectations, constraints, schema checks, null profiles.

Rule counts are collected with ``DataFrame.observe``: the counters ride along
with the job that consumes the data and add no extra pass over it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def _passes(rule: Column) -> Column:
    """A rule passes only when it is true; null fails it."""
    return F.coalesce(rule, F.lit(False))


def expect(df: DataFrame, rules: Mapping[str, Column], action: str = "drop",
           observation: Observation | str | None = None) -> tuple[DataFrame, Observation]:
    """Apply named row rules.

    ``action="drop"`` removes rows failing any rule; ``"warn"`` keeps them.
    Either way the observation records ``rows`` and ``failed_<rule>`` (a row
    can fail several rules).  Works on batch and streaming DataFrames.
    """
    obs = observation if isinstance(observation, Observation) else Observation(observation or "expectations")
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~_passes(rule)).alias(f"failed_{name}") for name, rule in rules.items()]
    observed = df.observe(obs, *metrics)
    if action == "drop" and rules:
        keep = None
        for rule in rules.values():
            keep = _passes(rule) if keep is None else keep & _passes(rule)
        observed = observed.where(keep)
    elif action not in ("drop", "warn"):
        raise ValueError(f"unknown expectation action {action!r}")
    return observed, obs


def rule_failures(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule with the number of rows failing it (as a table, in one pass)."""
    aggs = [F.count_if(~_passes(rule)).alias(name) for name, rule in rules.items()]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as (rule, failed)")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: total rows, nulls (and NaN for floating columns), and their percentage."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"n_{len(aggs)}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{f.name.replace(chr(39), chr(39) * 2)}', `n_{i + 1}`"
                      for i, f in enumerate(df.schema.fields))
    long = wide.selectExpr("__rows", f"stack({len(df.schema.fields)}, {pairs}) as (column, nulls)")
    return long.select(
        "column",
        F.col("__rows").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.when(F.col("__rows") > 0, F.round(F.col("nulls") * 100.0 / F.col("__rows"), 2))
        .cast("double").alias("null_pct"),
    )


def schema_issues(actual: StructType, expected: StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Fields missing from, extra in, or of another type than the expected schema."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    issues = []
    for name, dtype in want.items():
        if name not in have:
            issues.append((name, "MISSING", dtype.simpleString(), None))
        elif have[name] != dtype:
            issues.append((name, "TYPE", dtype.simpleString(), have[name].simpleString()))
    for name, dtype in have.items():
        if name not in want:
            issues.append((name, "EXTRA", None, dtype.simpleString()))
    return issues


def schema_issue_frame(spark: SparkSession, issues) -> DataFrame:
    return spark.createDataFrame(
        issues, "field string, issue string, expected_type string, actual_type string")


class ConstraintViolation(Exception):
    """Raised when a write is refused because rows break a constraint."""


def count_violations(df: DataFrame, constraint: Column) -> int:
    """Rows for which a CHECK-style constraint is false (null passes, as in SQL CHECK)."""
    return df.where(~F.coalesce(constraint, F.lit(True))).count()
