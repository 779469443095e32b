"""Target encoding for high-cardinality keys, such as sections and spots.

Encodings are stored in tables and joined to the input, so they do not need to fit in a model object.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayledger.operators.joins import join_groups
from bayledger.sources.scratch import materialize
from bayledger.sources.tables import store_all

GLOBAL_MEAN = "overall"


@dataclass(frozen=True)
class GroupMean:
    """A per-group label mean, smoothed towards ``prior`` with a weight of ``prior_rows`` pseudo-observations."""

    name: str
    keys: Sequence[str]
    prior: str
    prior_rows: float

    def cell(self) -> Column:
        """Return a hash that identifies this mean's group among those with the same value of the first key."""
        return F.xxhash64(F.lit(self.name), *self.keys[1:])


@dataclass(frozen=True)
class GroupMeans:
    """A target encoder for the ``label`` column, persisted under ``folder``.

    Each mean may use an earlier mean or ``GLOBAL_MEAN`` as its prior. Means with the same first key share one table,
    with one row per key value, and so need only one join. Their remaining keys must have low cardinality, such as the
    hour of day.
    """

    folder: str
    means: Sequence[GroupMean]

    def fit(self, train_df: DataFrame) -> None:
        """Compute the global mean and each group's row count and label sum in a single pass, and store them."""
        keys = list(dict.fromkeys(key for mean in self.means for key in mean.keys))
        groups = train_df.groupingSets([mean.keys for mean in self.means], *keys)
        grouped_by = F.concat_ws(
            ",", *(F.when(F.grouping(key) == 0, key) for key in sorted(keys))
        ).alias("grouped_by")
        totals = materialize(
            groups.agg(
                grouped_by, F.count("*").alias("rows"), F.sum("label").alias("total")
            )
        )

        def in_grouping_set(mean: GroupMean) -> Column:
            return F.col("grouped_by") == ",".join(sorted(mean.keys))

        tables = {
            GLOBAL_MEAN: totals.filter(in_grouping_set(self.means[0])).agg(
                (F.sum("total") / F.sum("rows")).alias(GLOBAL_MEAN)
            )
        }
        for key, means in self._by_first_key().items():
            cells = totals.withColumn(
                "cell",
                F.coalesce(
                    *(F.when(in_grouping_set(mean), mean.cell()) for mean in means)
                ),
            )
            stats_by_cell = F.map_from_entries(
                F.collect_list(F.struct("cell", F.struct("rows", "total")))
            )
            row_count = F.sum(F.when(in_grouping_set(means[0]), F.col("rows"))).alias(
                "_size"
            )
            tables[key] = (
                cells.dropna(subset="cell")
                .groupBy(key)
                .agg(stats_by_cell.alias("_cells"), row_count)
            )
        store_all(tables, self.folder)

    def overall(self, spark: SparkSession) -> float | None:
        """Return the global label mean, or ``None`` if the training set was empty."""
        return (
            spark.read.schema(f"{GLOBAL_MEAN} double")
            .parquet(f"{self.folder}/{GLOBAL_MEAN}")
            .first()[0]
        )

    def encode(self, df: DataFrame, salt_col: str, training: bool = False) -> DataFrame:
        """Add one column per mean. If ``training`` is set, use leave-one-out encoding to avoid target leakage."""
        spark = df.sparkSession
        excluded_sum, excluded_count = (F.col("label"), 1) if training else (0, 0)
        encoded = df
        for key, means in self._by_first_key().items():
            table = spark.read.parquet(f"{self.folder}/{key}")
            joined = join_groups(
                encoded,
                table.drop("_size"),
                [key],
                salt_col,
                "left",
                table,
                F.col("_size"),
            )
            encoded = joined.withColumns(
                {mean.name: F.col("_cells")[mean.cell()] for mean in means}
            ).drop("_cells")
        encoded = encoded.withColumn(GLOBAL_MEAN, F.lit(self.overall(spark)))
        for mean in self.means:
            stats = F.col(mean.name)
            total = (
                F.zeroifnull(stats["total"])
                - excluded_sum
                + F.col(mean.prior) * mean.prior_rows
            )
            encoded = encoded.withColumn(
                mean.name,
                total
                / (F.zeroifnull(stats["rows"]) - excluded_count + mean.prior_rows),
            )
        return encoded

    def _by_first_key(self) -> dict[str, list[GroupMean]]:
        return {
            mean.keys[0]: [
                other for other in self.means if other.keys[0] == mean.keys[0]
            ]
            for mean in self.means
        }
