"""Warehouse table constraints. Parquet does not enforce them, so loads validate them before writing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayledger.operators.joins import join_dimension
from bayledger.schemas import DIM_ZONES, FACT_OCCUPANCY, Schema


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on a stored table. Lengths are measured in code points, including padding."""

    name: str
    schema: Schema
    primary_key: str
    required: Sequence[str]
    max_lengths: Mapping[str, int]
    unique: Sequence[str] = ()

    def checks(self) -> list[tuple[str, str, Column]]:
        """Return (column name, rule name, violation condition) tuples. The conditions never evaluate to null."""
        null_checks = [
            (name, "not_null", F.col(name).isNull()) for name in self.required
        ]
        length_checks = [
            (name, "max_length", F.col(name).isNotNull() & (F.length(name) > limit))
            for name, limit in self.max_lengths.items()
        ]
        return null_checks + length_checks

    def violated(self) -> Column:
        return reduce(or_, (is_violated for _, _, is_violated in self.checks()))

    def reason(self) -> Column:
        """The rules that a row breaks, such as ``spot_id:not_null``; null if it breaks none."""
        rule_labels = (
            F.when(is_violated, f"{column}:{rule}")
            for column, rule, is_violated in self.checks()
        )
        return F.when(self.violated(), F.concat_ws(",", *rule_labels))


ZONE_CONSTRAINTS = TableConstraints(
    "dim_zones",
    DIM_ZONES,
    primary_key="zone_id",
    required=("zone_name", "total_capacity"),
    max_lengths={"zone_name": 100, "parking_area": 100},
    unique=("zone_name",),
)
FACT_CONSTRAINTS = TableConstraints(
    "fact_occupancy",
    FACT_OCCUPANCY,
    primary_key="id",
    required=("event_timestamp", "spot_id"),
    max_lengths={"occupancy_status": 20, "vehicle_type": 50, "traffic_level": 20},
)


def constraint_violations(df: DataFrame, rules: TableConstraints) -> DataFrame:
    """Count violations of each not-null and max-length rule in a single scan, returning one row per rule."""
    counts = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count_if(is_violated).alias("violations"),
        )
        for column, rule, is_violated in rules.checks()
    )
    return df.agg(F.array(*counts).alias("counts")).select(
        F.lit(rules.name).alias("table_name"), F.inline("counts")
    )


def unique_key_violations(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """The values of a key that occur more than once, and null even if it occurs only once."""
    return (
        df.groupBy(key.alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .filter((F.col("row_count") > 1) | F.col("key_value").isNull())
        .select(
            F.lit(key_name).alias("key_name"),
            F.col("key_value").cast("string"),
            "row_count",
        )
    )


def orphan_facts(facts: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Return facts whose ``zone_id`` is missing from the dimension, ignoring null keys."""
    facts_with_zone = facts.filter(F.col("zone_id").isNotNull())
    return join_dimension(
        facts_with_zone, dim_zones.select("zone_id"), "zone_id", "id", "left_anti"
    )


def star_violations(dim_zones: DataFrame, facts: DataFrame) -> DataFrame:
    """Return ``constraint_violations`` for both tables, plus one row per unique key and one for the foreign key."""

    def summarize_violations(
        df: DataFrame, rules: TableConstraints, column: str, rule: str
    ) -> DataFrame:
        labels = {
            "table_name": F.lit(rules.name),
            "column_name": F.lit(column),
            "rule": F.lit(rule),
        }
        return df.agg(F.count("*").alias("violations")).withColumns(labels)

    results = []
    for df, rules in ((dim_zones, ZONE_CONSTRAINTS), (facts, FACT_CONSTRAINTS)):
        results.append(constraint_violations(df, rules))
        for key in (rules.primary_key, *rules.unique):
            results.append(
                summarize_violations(
                    unique_key_violations(df, F.col(key), key), rules, key, "unique"
                )
            )
    results.append(
        summarize_violations(
            orphan_facts(facts, dim_zones), FACT_CONSTRAINTS, "zone_id", "foreign_key"
        )
    )
    return reduce(DataFrame.unionByName, results)
