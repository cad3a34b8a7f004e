"""Segmentation: standardise features, cluster the rows, and persist the model to score new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.literals import array_literal, literal_dataframe, quoted
from riskloom.operators import kmeans
from riskloom.operators.kmeans import Cluster
from riskloom.operators.scaling import Scaling
from riskloom.scratch import materialize, scratch_scope
from riskloom.sources.folders import Folder, VersionedOutput

DEFAULT_K = 5
DEFAULT_SEED = 123

_MODEL_COLUMNS = {
    "scaling": "struct<features: array<string>, means: array<double>, deviations: array<double>>",
    "clusters": "array<struct<center: array<double>, size: bigint, mean: array<double>,"
    " cost: double, members: bigint>>",
}


def build_weighted_points(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Return each distinct feature vector as a z-scored ``point`` with its row count as ``weight``.

    Vectors containing nulls are dropped. Encoded features have few distinct combinations, so
    k-means iterates over this small table instead of rescanning the input.
    """
    combinations = df.groupBy(*map(quoted, scaling.features)).agg(
        F.count("*").alias("weight")
    )
    return materialize(
        combinations.dropna().withColumn("point", F.array(*scaling.z_scores()))
    )


@dataclass(frozen=True)
class SegmentModel:
    """Fitted scaling parameters and clusters, numbered from 0 by descending size."""

    scaling: Scaling
    clusters: list[Cluster]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        k: int = DEFAULT_K,
        seed: int = DEFAULT_SEED,
    ) -> SegmentModel:
        """Fit the scaling and the clusters.

        Rows with a null feature contribute to the other features' scaling but are not clustered.
        """
        return cls.fit_scaled(df, Scaling.fit(df, features), k, seed)

    @classmethod
    @scratch_scope()
    def fit_scaled(
        cls, df: DataFrame, scaling: Scaling, k: int, seed: int
    ) -> SegmentModel:
        return cls(
            scaling, kmeans.fit(build_weighted_points(df, scaling), [k], seed)[k]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str | PathLike) -> SegmentModel:
        folder = VersionedOutput(Folder(spark, path)).latest()
        row = spark.read.parquet(folder.path).first().asDict(recursive=True)
        return cls(
            Scaling(**row["scaling"]), [Cluster(**fields) for fields in row["clusters"]]
        )

    def save(self, spark: SparkSession, path: str | PathLike) -> None:
        """Save the model as the latest version at ``path``, which ``load`` reads."""
        row = (asdict(self.scaling), [asdict(cluster) for cluster in self.clusters])
        with VersionedOutput(Folder(spark, path)).new() as staging:
            literal_dataframe(spark, _MODEL_COLUMNS, [row]).write.mode(
                "append"
            ).parquet(staging.path)

    @property
    def centers(self) -> list[kmeans.Point]:
        return [cluster.center for cluster in self.clusters]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cluster`` and ``distance`` to its centre, null if any feature is null.

        Requires no shuffle and supports streaming DataFrames.
        """
        assigned = kmeans.with_nearest_cluster(
            df, self.scaling.formulas(), self.centers
        )
        distance = F.sqrt("squared_distance").alias("distance")
        return assigned.select(*map(quoted, df.columns), "cluster", distance)

    def members(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null feature and ``assign`` the rest to clusters."""
        return self.assign(df.dropna(subset=list(map(quoted, self.scaling.features))))

    def center_of(self, cluster_col: str = "cluster") -> Column:
        """Look up the z-scored centre of the cluster in ``cluster_col``; null if there is none."""
        return F.get(array_literal(self.centers, "array<double>"), F.col(cluster_col))
