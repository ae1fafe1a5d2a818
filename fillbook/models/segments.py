"""Cluster accounts into segments by trade frequency, holding time and trade size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.functions.times import seconds_between
from fillbook.models.stored import load_model_fields, save_model_fields
from fillbook.operators.trades import filter_comparable_trades

FEATURES = ("log_trades", "log_hold", "log_investment")

# A standard deviation below this is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12
_MAX_STARTS = 5


def build_account_features(trades: DataFrame) -> DataFrame:
    """Compute log-scaled features for each account with at least one comparable trade."""
    return (
        filter_comparable_trades(trades)
        .groupBy("account_id")
        .agg(
            F.log(F.count("*")).alias("log_trades"),
            F.avg(F.log1p(seconds_between("open_time", "close_time"))).alias(
                "log_hold"
            ),
            F.avg(F.log("investment")).alias("log_investment"),
        )
    )


@dataclass(frozen=True)
class SegmentModel:
    """A k-means model: the means and scale factors for standardisation, and the centroids."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, account_features: DataFrame, num_segments: int = 5) -> SegmentModel:
        """Cluster the materialized output of :func:`build_account_features`.

        ``num_segments`` is capped at the number of distinct feature vectors.
        """
        stats = account_features.agg(
            F.count_distinct(*FEATURES),
            F.array(*map(F.avg, FEATURES)),
            F.array(*map(F.stddev_pop, FEATURES)),
        )
        num_distinct, means, stddevs = stats.first()
        origin = [0.0] * len(FEATURES)
        if num_distinct < 2:
            return cls(origin, origin, [origin])
        factors = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
        scaled = cls(means, factors, [])._scaled()
        vectors = account_features.select(
            array_to_vector(F.array(*scaled)).alias("features")
        )
        k = min(num_segments, num_distinct)
        # A poor initialization can leave a cluster empty, so retry with a different seed.
        for seed in range(_MAX_STARTS):
            k_means = KMeans(k=k, seed=seed, initSteps=2 + seed, maxIter=50, tol=0.005)
            model = k_means.fit(vectors)
            if sum(size > 0 for size in model.summary.clusterSizes) == k:
                centres = sorted(centre.tolist() for centre in model.clusterCenters())
                return cls(means, factors, centres)
        raise RuntimeError(
            f"{_MAX_STARTS} starts of k-means each left a segment without accounts"
        )

    def assign(self, account_features: DataFrame) -> DataFrame:
        """Add ``segment``, the nearest centroid's index. Indices increase with trade frequency."""
        scaled = self._scaled()
        distances = F.array(
            *(
                sum(
                    (value - coord) * (value - coord)
                    for value, coord in zip(scaled, centre, strict=True)
                )
                for centre in self.centres
            )
        )
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return account_features.withColumn("segment", nearest_index.cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version of the table at ``path``."""
        save_model_fields(spark, path, self)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        """Load the latest model saved at ``path``."""
        return cls(**load_model_fields(spark, path))

    def _scaled(self) -> list[Column]:
        return [
            (F.col(name) - mean) * factor
            for name, mean, factor in zip(
                FEATURES, self.means, self.factors, strict=True
            )
        ]
