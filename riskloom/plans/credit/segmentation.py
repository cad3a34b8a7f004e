"""K-means customer segmentation and reports for three sets of risk features."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.literals import array_literal, literal_dataframe
from riskloom.operators import kmeans
from riskloom.operators.scaling import Scaling
from riskloom.operators.segments import (
    DEFAULT_K,
    DEFAULT_SEED,
    SegmentModel,
    build_weighted_points,
)
from riskloom.plans.credit.cleaning import YES
from riskloom.sources.folders import Folder, VersionedOutput
from riskloom.sources.tables import double_columns

log = logging.getLogger(__name__)

# Feature columns per segmentation. Categorical features, such as occupation, are scaled as numeric.
FEATURE_SETS = {
    "history": (
        "flawed_account",
        "overdue",
        "bad_debt",
        "forced_stop",
        "bounced_check",
        "refused_account",
    ),
    "economic": (
        "loan_balance",
        "personal_income",
        "personal_expense",
        "family_income",
        "card_spend",
    ),
    "income": ("occupation", "age_band", "housing"),
}

# Sentinel cluster ID for customers with a null feature, used when counts must include everyone.
UNASSIGNED = -1

# Outlier threshold, as a multiple of the cluster's root mean square distance to its center.
OUTLIER_DISTANCE = 2.0

# With fixed initial centers, squared distances within this tolerance are treated as ties.
FIXED_INIT_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Segmentation:
    """Customer data and one fitted model per selected feature set."""

    customers: DataFrame
    models: Mapping[str, SegmentModel]

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        feature_sets: Sequence[str] = tuple(FEATURE_SETS),
        k: int = DEFAULT_K,
        seed: int = DEFAULT_SEED,
    ) -> Segmentation:
        features = [FEATURE_SETS[name] for name in feature_sets]
        shared_scaling = Scaling.fit(customers, sorted(set().union(*features)))
        scalings = map(shared_scaling.only, features)
        fit_tasks = (
            partial(SegmentModel.fit_scaled, customers, scaling, k, seed)
            for scaling in scalings
        )
        models = run_concurrently(customers.sparkSession, fit_tasks)
        return cls(customers, dict(zip(feature_sets, models, strict=True)))

    def labels(self) -> DataFrame:
        """Return each customer's ``cluster`` per ``feature_set`` in which they have no nulls."""
        clusters = self._assigned().toDF("row_id", *self.models)
        labels = clusters.unpivot("row_id", None, "feature_set", "cluster")
        return labels.dropna(subset="cluster").select(
            "feature_set", "row_id", "cluster"
        )

    def set_aside(self) -> DataFrame:
        """Return the customers excluded from each ``feature_set`` because of a null feature."""
        incomplete_sets = (
            F.when(
                F.greatest(*map(F.isnull, model.scaling.features), F.lit(False)), name
            )
            for name, model in self.models.items()
        )
        feature_set = F.explode(F.array_compact(F.array(*incomplete_sets))).alias(
            "feature_set"
        )
        return self.customers.select(feature_set, "row_id")

    def sizes(self) -> DataFrame:
        """Return the number of customers in each cluster, largest first."""
        schema = {"feature_set": "string", "cluster": "int", "n_customers": "bigint"}
        rows = (
            (name, cluster_id, cluster.size)
            for name, cluster_id, cluster in self._occupied()
        )
        return literal_dataframe(self.customers.sparkSession, schema, rows)

    def centers(self) -> DataFrame:
        """Return cluster centers per feature, standardized (``center``) and raw (``center_code``)."""
        schema = {
            "feature_set": "string",
            "cluster": "int",
            "feature": "string",
            "center": "double",
            "center_code": "double",
            "n_customers": "bigint",
        }
        rows = []
        for name, cluster_id, cluster in self._occupied():
            scaling = self.models[name].scaling
            unscaled_center = scaling.restore(cluster.center)
            coordinates = zip(
                scaling.features, cluster.center, unscaled_center, strict=True
            )
            rows += [
                (name, cluster_id, *coordinate, cluster.size)
                for coordinate in coordinates
            ]
        return literal_dataframe(self.customers.sparkSession, schema, rows)

    def crosstab(self) -> DataFrame:
        """Count customers per combination of clusters, and add each cluster's center."""
        cluster_cols = [f"{name}_cluster" for name in self.models]
        centers = {
            f"{name}_center": model.center_of(f"{name}_cluster")
            for name, model in self.models.items()
        }
        combinations = (
            self._assigned().fillna(UNASSIGNED, cluster_cols).groupBy(*cluster_cols)
        )
        return combinations.agg(F.count("*").alias("n_customers")).withColumns(centers)

    def publish(self, output: str | PathLike) -> str:
        """Write ``labels``, ``centers``, ``sizes`` and ``set_aside``, and return their folder."""
        reports = {
            "labels": self.labels(),
            "centers": self.centers(),
            "sizes": self.sizes(),
            "set_aside": self.set_aside(),
        }
        spark = self.customers.sparkSession
        with VersionedOutput(Folder(spark, output)).new() as version_dir:
            write_tasks = [
                partial(reports[name].write.parquet, (version_dir / name).path)
                for name in reports
            ]
            n_customers, *_ = run_concurrently(
                spark, [self.customers.count, *write_tasks]
            )
        for name, model in self.models.items():
            sizes = [cluster.size for cluster in model.clusters]
            log.info(
                "%s: cluster sizes %s, %d set aside",
                name,
                sizes,
                n_customers - sum(sizes),
            )
        return version_dir.path

    def _assigned(self) -> DataFrame:
        """Return ``row_id`` and one ``<feature set>_cluster`` column per model, in a single pass."""
        df = self.customers
        for name, model in self.models.items():
            df = model.assign(df).drop("distance")
            df = df.withColumnRenamed("cluster", f"{name}_cluster")
        return df.select("row_id", *(f"{name}_cluster" for name in self.models))

    def _occupied(self) -> list[tuple[str, int, kmeans.Cluster]]:
        return [
            (name, cluster_id, cluster)
            for name, model in self.models.items()
            for cluster_id, cluster in enumerate(model.clusters)
            if cluster.size
        ]


def score(model: SegmentModel, customers: DataFrame) -> DataFrame:
    """Return each customer's cluster, ``center``, ``distance`` and ``unusual`` outlier flag."""
    mean_squares = (cluster.cost / max(cluster.size, 1) for cluster in model.clusters)
    thresholds = (
        OUTLIER_DISTANCE * math.sqrt(mean_square) for mean_square in mean_squares
    )
    is_outlier = F.col("distance") > F.get(
        array_literal(thresholds, "double"), F.col("cluster")
    )
    return model.assign(customers).select(
        "row_id",
        "cluster",
        model.center_of().alias("center"),
        "distance",
        is_outlier.alias("unusual"),
    )


def risk_profile(model: SegmentModel, customers: DataFrame) -> DataFrame:
    """Return each cluster's center, size, overdue rate and bad debt rate. Rates ignore nulls."""
    members = model.members(customers)
    rates = {
        f"{flag}_rate": F.avg((F.col(flag) == YES).cast("double"))
        for flag in ("overdue", "bad_debt")
    }
    profile = members.groupBy("cluster").agg(
        F.count("*").alias("n_customers"),
        *(rate.alias(name) for name, rate in rates.items()),
    )
    return profile.select(
        "cluster", model.center_of().alias("center"), "n_customers", *rates
    )


def compare_cluster_counts(
    customers: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``centers``, ``cost`` (sum of squared distances) and ``silhouette`` for each k."""
    points = build_weighted_points(customers, Scaling.fit(customers, features))
    models = kmeans.fit(points, ks, seed)
    silhouettes = kmeans.mean_silhouettes(points, models)
    schema = {
        "k": "int",
        "centers": "array<array<double>>",
        **double_columns(["cost", "silhouette"]),
    }
    rows = (
        (
            k,
            [c.center for c in clusters],
            sum(c.cost for c in clusters),
            silhouettes.get(k),
        )
        for k, clusters in models.items()
    )
    return literal_dataframe(customers.sparkSession, schema, rows)


def cluster_from_frequent_profiles(
    customers: DataFrame, features: Sequence[str], k: int = DEFAULT_K
) -> DataFrame:
    """Run deterministic k-means, initialized with the k most frequent feature vectors."""
    points = build_weighted_points(customers, Scaling.fit(customers, features))
    initial_centers = [
        row.point for row in points.orderBy(F.desc("weight"), *features).take(k)
    ]
    clusters, iterations = kmeans.fit_from_centers(
        points, initial_centers, FIXED_INIT_TIE_TOLERANCE
    )
    schema = {
        "cluster": "int",
        "center": "array<double>",
        "n_customers": "bigint",
        "rounds": "int",
    }
    rows = (
        (i, cluster.mean, cluster.size, iterations)
        for i, cluster in enumerate(clusters)
    )
    return literal_dataframe(customers.sparkSession, schema, rows)
