"""Queries that fit and apply models on the trade flows table."""

from pyspark.sql import DataFrame, SparkSession

from entrepot.models import (
    clusters,
    forecast,
    gravity,
    prices,
    recommendations,
    survival,
    suspects,
)
from entrepot.sources.dataset import Dataset


def gravity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yearly gravity model of bilateral trade on exporter and importer size."""
    return gravity.fit_gravity_regression(Dataset(spark, data_dir).flows)


def impute_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quantities and predict the latest year's quantities for evaluation."""
    return prices.impute_quantities(Dataset(spark, data_dir).flows)


def predict_link_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's predicted survival probability and actual outcome in the latest year."""
    return survival.predict_link_survival(Dataset(spark, data_dir).flows)


def forecast_chapter_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual exports per country and chapter for the latest year."""
    return forecast.forecast_chapter_exports(Dataset(spark, data_dir).flows)


def cluster_export_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exporter-years to six clusters based on their export shares by chapter."""
    return clusters.cluster_export_profiles(Dataset(spark, data_dir).flows)


def recommend_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten headings that each country is likely to start exporting."""
    return recommendations.recommend_new_exports(Dataset(spark, data_dir).flows)


def score_suspect_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's likely misreported flows for review, excluding those already revised."""
    dataset = Dataset(spark, data_dir)
    return suspects.rank_suspect_flows(dataset.flows, dataset.revisions)
