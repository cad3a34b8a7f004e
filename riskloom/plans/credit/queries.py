"""Credit card customer reports, computed from a directory of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.scaling import Scaling
from riskloom.operators.segments import SegmentModel
from riskloom.plans.credit import cleaning, segmentation
from riskloom.plans.credit.segmentation import FEATURE_SETS, Segmentation
from riskloom.scratch import scratch_path
from riskloom.sources.feeds import Feeds
from riskloom.sources.tables import CARD_CUSTOMERS


def credit_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers rejected by each combination of cleaning rules, and those who pass."""
    return cleaning.audit_rules(_read_customers(spark, data_dir))


def credit_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer risk features to z-scores, so no feature dominates due to its scale."""
    customers = _read_customers(spark, data_dir)
    features = {name for names in FEATURE_SETS.values() for name in names}
    feature_cols = [name for name in customers.columns if name in features]
    return customers.select("row_id", *Scaling.fit(customers, feature_cols).z_scores())


def credit_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the center and customer count of every segment in the three feature sets."""
    return Segmentation.fit(_read_customers(spark, data_dir)).centers()


def credit_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count of every segment in the three feature sets, largest first."""
    return Segmentation.fit(_read_customers(spark, data_dir)).sizes()


def credit_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per combination of history, economic and income segments."""
    return Segmentation.fit(_read_customers(spark, data_dir)).crosstab()


def credit_segmentation_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit-history segment of each customer who passes all three cleaning rules."""
    valid_customers = _read_customers(spark, data_dir).filter(
        cleaning.passes_all_rules()
    )
    folder = Segmentation.fit(valid_customers, ["history"]).publish(
        scratch_path(spark, "segments")
    )
    return spark.read.parquet(f"{folder}/labels").drop("feature_set")


def credit_segment_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overdue and bad debt rates of each economic segment."""
    customers = _read_customers(spark, data_dir)
    model = SegmentModel.fit(customers, FEATURE_SETS["economic"])
    return segmentation.risk_profile(model, customers)


def credit_choose_k(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Compute the economic segmentation's cost and silhouette score per k, to validate k = 5."""
    customers = _read_customers(spark, data_dir)
    return segmentation.compare_cluster_counts(customers, FEATURE_SETS["economic"], ks)


def credit_kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the economic segmentation with deterministic initialization, reproducible in any tool."""
    customers = _read_customers(spark, data_dir)
    return segmentation.cluster_from_frequent_profiles(
        customers, FEATURE_SETS["economic"]
    )


def credit_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the economic model, then flag customers who are outliers in their segment."""
    customers = _read_customers(spark, data_dir)
    path = scratch_path(spark, "model")
    SegmentModel.fit(customers, FEATURE_SETS["economic"]).save(spark, path)
    return segmentation.score(SegmentModel.load(spark, path), customers)


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).read(CARD_CUSTOMERS)
