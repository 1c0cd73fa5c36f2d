"""Queries for model-based quality checks and customer entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.learning.linkage import link_customers
from rowsieve.learning.prices import PriceModel
from rowsieve.learning.triage import triage_rows
from rowsieve.plans.customers import cluster_by_contact
from rowsieve.plans.provinces import Provinces
from rowsieve.sources.tables import read_table
from rowsieve.sources.workspace import generate_folder_path


def learn_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price model on trusted orders and flag anomalous prices in the raw table."""
    model = PriceModel.fit(read_table(spark, data_dir, "sales_trusted"))
    return model.score(read_table(spark, data_dir, "sales_raw"))


def learn_review_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's rejection probability with a model trained on past review labels."""
    scores, _ = _run_triage(spark, data_dir)
    return scores.select("row_id", "label_use", "reject_probability")


def review_triage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the triage model on the held-out review labels."""
    _, metrics = _run_triage(spark, data_dir)
    return metrics


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs linked directly or transitively by a shared email or phone number."""
    return cluster_by_contact(read_table(spark, data_dir, "crm_customers"))


def link_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customer IDs that belong to the same person and attach that person's golden record."""
    return link_customers(
        read_table(spark, data_dir, "crm_customers"), Provinces.standard(spark)
    )


def _run_triage(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return triage_rows(
        read_table(spark, data_dir, "sales_raw"),
        read_table(spark, data_dir, "review_labels"),
        Provinces.read(spark, data_dir),
        generate_folder_path(spark, "triage"),
    )
