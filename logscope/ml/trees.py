"""Gradient-boosted trees, trained with MLlib on binned features and scored by array lookup.

MLlib's trees split only at quantile bin boundaries, so they cannot distinguish requests in the
same grid cell. Pre-aggregating by cell gives an equivalent problem and reduces the full scan
required for every level of every tree to a scan of a few thousand rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.constants import array_literal
from logscope.ml.features import Points, Scaling
from logscope.ml.labels import SEED
from logscope.operators.blocks import OrderSpec, compute_range_blocks
from logscope.operators.reuse import materialize, materialized, release
from logscope.operators.windows import running_sums

BINS = 32


@dataclass(frozen=True)
class BinGrid:
    """Bin boundaries for each feature. Cells are indexed with the last feature varying fastest."""

    cuts: dict[str, list[float]]

    @classmethod
    def at_quantiles(
        cls, points: Points, features: Sequence[str], num_bins: int
    ) -> "BinGrid":
        """Split each feature into bins of roughly equal frequency.

        The quantiles are exact and cover all requests. Only the values where the cumulative count
        crosses a quantile boundary are collected to the driver.
        """
        unpivoted_df = points.table.unpivot("count", list(features), "feature", "value")
        counts_df = unpivoted_df.groupBy("feature", "value").agg(
            F.sum("count").alias("count")
        )
        with materialized(counts_df) as histogram_df:
            (blocks,) = compute_range_blocks(
                histogram_df, OrderSpec([F.col("value")], ["feature"])
            )
            quantiles = (
                running_sums(histogram_df, blocks, "value", ["count"])
                .filter(
                    f"(running_count - count) * {num_bins} div total_count"
                    f" < least(running_count * {num_bins} div total_count, {num_bins - 1})"
                )
                .collect()
            )
        # Features are integers; splitting just above a quantile gives a frequent value its own bin.
        splits = sorted((row.value + 0.5, row.feature) for row in quantiles)
        return cls(
            {
                name: [split for split, feature in splits if feature == name]
                for name in features
            }
        )

    @property
    def bin_counts(self) -> dict[str, int]:
        """The number of bins per feature, keyed by bin column name."""
        return {f"{name}_bin": len(splits) + 1 for name, splits in self.cuts.items()}

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add a bin index column for each feature."""
        binned_df = Bucketizer(
            splitsArray=[
                [-math.inf, *splits, math.inf] for splits in self.cuts.values()
            ],
            inputCols=list(self.cuts),
            outputCols=list(self.bin_counts),
        ).transform(df)
        # The cast drops Bucketizer's metadata, which would make trees treat bins as categorical.
        return binned_df.withColumns(
            {name: F.col(name).cast("int") for name in self.bin_counts}
        )

    def cell(self) -> Column:
        """Compute the cell index from the bin columns."""
        cell_index = F.lit(0)
        for name, num_bins in self.bin_counts.items():
            cell_index = cell_index * num_bins + F.col(name).cast("int")
        return cell_index

    def all_cells(self, spark: SparkSession) -> DataFrame:
        """Return one row per cell, with its bin columns and its index as id."""
        stride = math.prod(self.bin_counts.values())
        cells_df = spark.range(0, stride, 1, 1)
        for name, num_bins in self.bin_counts.items():
            stride //= num_bins
            cells_df = cells_df.withColumn(
                name, F.pmod(F.floor(F.col("id") / stride), num_bins)
            )
        return cells_df


@dataclass(frozen=True)
class TreesFit:
    """A fitted ensemble's error probability per cell and its gain-based feature importances."""

    cuts: dict[str, list[float]]
    probabilities: list[float]
    importances: dict[str, float] | None = None

    def with_probability(
        self, rows: DataFrame, scaling: Scaling, name: str
    ) -> DataFrame:
        """Add the predicted error probability. Trees are scale-invariant, so scaling is unused."""
        grid = BinGrid(self.cuts)
        probability = F.get(
            array_literal(self.probabilities, "array<double>"), grid.cell()
        )
        return grid.with_bins(rows).withColumn(name, probability).drop(*grid.bin_counts)


class Cells:
    """Total weight per class and grid cell: the sufficient statistics for training trees."""

    def __init__(
        self, points: Points, features: Sequence[str], error_weight: float = 1.0
    ):
        self.grid = BinGrid.at_quantiles(points, features, BINS)
        weight = F.col("count") * F.when(F.col("label") == 1, error_weight).otherwise(
            1.0
        )
        keys = [*self.grid.bin_counts, "label"]
        totals_df = (
            self.grid.with_bins(points.table)
            .groupBy(*keys)
            .agg(F.sum(weight).alias("weight"))
        )
        # At most two rows per cell, regardless of the size of the log.
        self._stored = materialize(totals_df.repartition(1).sortWithinPartitions(*keys))
        assembler = VectorAssembler(
            inputCols=list(self.grid.bin_counts), outputCol="features"
        )
        self.training = assembler.transform(self._stored)
        self.everywhere = assembler.transform(
            self.grid.all_cells(totals_df.sparkSession)
        )

    def close(self) -> None:
        """Release the materialized histogram."""
        release(self._stored)


@dataclass(frozen=True)
class BoostedTrees:
    """A gradient-boosting estimator with a given tree count, maximum depth and learning rate."""

    size: int = 20
    depth: int = 5
    step: float = 0.1

    def fit(self, histogram: Cells) -> TreesFit:
        """Fit the full ensemble."""
        model = self._boost(histogram)
        probability = vector_to_array(F.col("probability"))[1]
        predictions = sorted(
            model.transform(histogram.everywhere).select("id", probability).collect()
        )
        importances = dict(
            zip(histogram.grid.cuts, model.featureImportances.toArray().tolist())
        )
        return TreesFit(
            histogram.grid.cuts, [value for _, value in predictions], importances
        )

    def fit_in_stages(self, histogram: Cells) -> list[TreesFit]:
        """Return the ensemble at each stage. Earlier trees never change, so one fit is enough."""
        model = self._boost(histogram)
        predictions_df = histogram.everywhere
        tree_cols = [f"tree{i}" for i in range(model.getNumTrees)]
        for tree, name in zip(model.trees, tree_cols):
            predictions_df = tree.setPredictionCol(name).transform(predictions_df)
        predictions = np.array(
            sorted(predictions_df.select("id", *tree_cols).collect())
        )[:, 1:]
        # MLlib's margin is half the log odds.
        log_odds = 2 * np.cumsum(predictions * model.treeWeights, axis=1)
        stages = (1 / (1 + np.exp(-log_odds))).T.tolist()
        return [
            TreesFit(histogram.grid.cuts, probabilities) for probabilities in stages
        ]

    def _boost(self, histogram: Cells) -> GBTClassificationModel:
        return GBTClassifier(
            weightCol="weight",
            maxIter=self.size,
            maxDepth=self.depth,
            stepSize=self.step,
            maxBins=max(histogram.grid.bin_counts.values()),
            seed=SEED,
        ).fit(histogram.training)
