"""Predict row rejections from past verdicts to prioritize the review queue.

Each row has binary features (signals): validation issue codes plus some soft data quality checks.
Rows with the same features are aggregated into one weighted example, so the logistic regression
iterates over a few thousand examples regardless of the number of labelled rows.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    log2,
    max_by,
    rint,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rowsieve.functions.columns import date_literal, map_of
from rowsieve.operators.flagging import SEPARATOR, issue_codes
from rowsieve.operators.reports import count_rows_where, count_issue_combinations
from rowsieve.operators.skew import adaptive_lookup_join
from rowsieve.plans import validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, SALES_COLUMNS
from rowsieve.sources.tables import store_table
from rowsieve.sources.workspace import Scratch

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
DEFAULT_SPLIT_DAY = date(2024, 1, 1)

# L2 penalty, divided by the number of labelled rows, that shrinks the weights of rare features.
RIDGE_PENALTY = 2.5
# Rounding removes floating-point noise from task aggregation order, keeping scores reproducible.
_WEIGHT_PLACES, _PROBABILITY_PLACES = 3, 6


@dataclass(frozen=True)
class TriageModel:
    """Logistic model of rejection, with an intercept and one log-odds weight per feature."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, labelled: DataFrame) -> "TriageModel":
        """Fit on rows with their features in ``issues`` and their label in ``rejected``."""
        examples = count_issue_combinations(labelled, ["rejected"]).withColumn(
            "signals", issue_codes()
        )
        with Scratch(labelled.sparkSession, "triage-examples") as scratch:
            return cls._fit(scratch.materialize(examples))

    @classmethod
    def _fit(cls, examples: DataFrame) -> "TriageModel":
        rejected = col("rejected")
        n_rejected, n_accepted = examples.agg(
            count_rows_where(rejected), count_rows_where(~rejected)
        ).first()
        n_labelled = n_rejected + n_accepted
        feature_counts = (
            examples.withColumn("signal", explode("signals"))
            .groupBy("signal")
            .sum("count")
        )
        vocabulary = sorted(
            feature
            for feature, n_rows in feature_counts.collect()
            if n_rows < n_labelled
        )
        if not (n_rejected and n_accepted and vocabulary):
            return cls(math.log((n_rejected + 1) / (n_accepted + 1)), {})
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "signals", "features", binary=True
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=RIDGE_PENALTY / n_labelled
        )
        model = estimator.fit(
            vectorizer.transform(examples).withColumn("label", rejected.cast("int"))
        )
        weights = (
            round(float(weight), _WEIGHT_PLACES)
            for weight in model.coefficients.toArray()
        )
        intercept = round(model.intercept, _WEIGHT_PLACES)
        return cls(intercept, dict(zip(vocabulary, weights, strict=True)))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``signal`` with its ``weight``; the intercept's signal is empty."""
        weights = map_of({"": self.intercept, **self.weights})
        return spark.range(1, numPartitions=1).select(
            explode(weights).alias("signal", "weight")
        )

    def probability(self) -> Column:
        """Return a row's rejection probability given its ``issues``."""
        weights = map_of(self.weights).cast("map<string,double>")
        log_odds = aggregate(
            issue_codes(),
            lit(self.intercept),
            lambda acc, feature: acc
            + coalesce(try_element_at(weights, feature), lit(0.0)),
        )
        return F.round(1 / (1 + exp(-log_odds)), _PROBABILITY_PLACES)


def triage_rows(
    sales: DataFrame,
    verdicts: DataFrame,
    provinces: Provinces,
    output_path: str,
    split_date: date = DEFAULT_SPLIT_DAY,
    cutoff: date = DEFAULT_CUTOFF,
) -> tuple[DataFrame, DataFrame]:
    """Train on verdicts before ``split_date``, score every row and evaluate on the other verdicts.

    Returns the scores and holdout metrics, as stored in ``output_path/scores`` and
    ``output_path/quality``. Feature weights are written to ``output_path/weights``.
    """
    split = (
        when(isnull("rejected"), UNLABELLED)
        .when(to_date("reviewed_at") < date_literal(split_date), TRAIN)
        .otherwise(TEST)
    )
    with Scratch(sales.sparkSession, "triage") as scratch:
        features = _extract_features(sales, provinces, cutoff, scratch)
        labelled = features.join(verdicts, "row_id", "left").withColumn(
            "label_use", split
        )
        dataset = scratch.materialize(labelled.drop("reviewed_at"))
        model = TriageModel.fit(dataset.filter(col("label_use") == TRAIN))
        scored = dataset.withColumn("reject_probability", model.probability())
        scores = store_table(scored, f"{output_path}/scores")
    store_table(model.as_table(sales.sparkSession), f"{output_path}/weights")
    return scores, store_table(evaluate_holdout(scores), f"{output_path}/quality")


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC and mean squared error on the test set.

    ``baseline_error`` is the error of always predicting the training set's rejection rate.
    """
    label = col("rejected").cast("double")
    base_rate = scores.filter(col("label_use") == TRAIN).agg(avg(label)).scalar()
    by_score = (
        scores.filter(col("label_use") == TEST)
        .groupBy(F.round("reject_probability", _PROBABILITY_PLACES).alias("score"))
        .agg(F.sum(label).alias("bad"), F.sum(1 - label).alias("good"))
    )
    n_rejected = col("bad")
    n_accepted = col("good")
    # Rounded scores have at most a million distinct values, few enough for an unpartitioned window.
    n_accepted_below = F.sum(n_accepted).over(Window.orderBy("score")) - n_accepted / 2

    def mean_squared_error(predicted: Column) -> Column:
        errors = n_rejected * (1 - predicted) ** 2 + n_accepted * predicted**2
        return try_divide(F.sum(errors), F.sum(n_rejected + n_accepted))

    return by_score.withColumns(
        {"good_below": n_accepted_below, "base_rate": base_rate}
    ).agg(
        coalesce(F.sum(n_rejected + n_accepted), lit(0)).cast("bigint").alias("n_test"),
        try_divide(
            F.sum(n_rejected * col("good_below")), F.sum(n_rejected) * F.sum(n_accepted)
        ).alias("roc_auc"),
        mean_squared_error(col("score")).alias("squared_error"),
        mean_squared_error(col("base_rate")).alias("baseline_error"),
    )


def _extract_features(
    sales: DataFrame, provinces: Provinces, cutoff: date, scratch: Scratch
) -> DataFrame:
    """Return each ``row_id`` with its feature codes in ``issues``."""
    soft_codes = (
        when(condition, code) for code, condition in _soft_check_features().items()
    )
    with_soft_codes = validation.with_parsed_values(sales).withColumn(
        "hints", concat_ws(SEPARATOR, *soft_codes)
    )
    # The product is only used as a key, so hash it to avoid shuffling long names.
    with_product_hash = with_soft_codes.withColumn("product", xxhash64("product_name"))
    flagged = scratch.materialize(
        validation.flag_sales(with_product_hash, provinces, cutoff).select(
            "row_id", "issues", "hints", "product", log2("price_num").alias("doublings")
        )
    )
    with_modal_price = adaptive_lookup_join(
        flagged, _modal_prices(flagged), ["product"]
    )
    outlier_code = when(F.abs(col("doublings") - col("usual")) > 2, "UNUSUAL_PRICE")
    feature_codes = concat_ws(SEPARATOR, "issues", "hints", outlier_code)
    return with_modal_price.select("row_id", feature_codes.alias("issues"))


def _modal_prices(df: DataFrame) -> DataFrame:
    """Return each product's modal log2 price in bins of 0.5. The mode is robust to outliers."""
    price_bin = rint(2 * col("doublings")) / 2
    bin_counts = (
        df.filter("doublings IS NOT NULL")
        .groupBy("product", price_bin.alias("band"))
        .count()
    )
    return bin_counts.groupBy("product").agg(
        max_by("band", struct("count", "band")).alias("usual")
    )


def _soft_check_features() -> dict[str, Column]:
    price = col("price_num")
    revenue = col("revenue").try_cast("double")
    expected_revenue = col("quantity_num") * price * (1 - col("discount_num") / 100)
    parsed_columns = {
        "unit_price": price,
        "discount_pct": "discount_num",
        "order_date": "order_dt",
        "ship_date": "ship_dt",
        "revenue": revenue,
    }
    optional_columns = (
        column for column in SALES_COLUMNS if column not in validation.REQUIRED_COLUMNS
    )
    return {
        **{f"NULL_{column.upper()}": isnull(column) for column in optional_columns},
        **{
            f"UNREADABLE_{column.upper()}": isnotnull(column) & isnull(parsed)
            for column, parsed in parsed_columns.items()
        },
        "NO_UNITS": ~col("quantity").rlike("^[^-]*[1-9]"),
        "REVENUE_GAP": F.abs(expected_revenue - revenue) > 0.015,
    }
