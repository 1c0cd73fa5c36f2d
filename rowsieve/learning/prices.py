"""Model expected unit prices to detect anomalies that a global threshold would miss.

The model is additive in log price: a baseline level per product, a step at each volume tier, and a
time trend. An unseen product falls back to its category's level, then to the overall level.
Predictions are clamped to the price range seen in training.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    greatest,
    lit,
    log,
    when,
    year,
)

from rowsieve.functions.numeric import clamp
from rowsieve.functions.parsing import parse_date, parse_number, parse_number_prefix
from rowsieve.operators.skew import adaptive_lookup_join
from rowsieve.session import run_concurrently
from rowsieve.sources.workspace import Scratch, materialize

# Quantity thresholds at which volume pricing may apply. The model learns the effect of each.
VOLUME_TIERS = (2, 3, 5, 10, 20, 50, 100)
ANOMALY_FACTOR = 3
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class PriceEffects:
    """Quantity and date effects on log price, relative to a product's baseline level."""

    tier_steps: dict[int, float]
    monthly_trend: float
    first_month: int
    last_month: int

    def total(self, quantity: Column, month: Column) -> Column:
        """Sum the effects, treating a null quantity as 1 and a null month as the training midpoint.

        The trend is not extrapolated beyond the training period.
        """
        midpoint = (self.first_month + self.last_month) / 2
        month_offset = coalesce(
            clamp(month, self.first_month, self.last_month) - midpoint, lit(0)
        )
        tier_effects = (
            when(quantity >= threshold, step).otherwise(0)
            for threshold, step in self.tier_steps.items()
        )
        return sum(tier_effects, self.monthly_trend * month_offset)


@dataclass(frozen=True)
class PriceModel:
    """Log-linear price model. Levels are tables in shared storage, so any catalogue size works."""

    effects: PriceEffects
    product_levels: DataFrame
    category_levels: DataFrame
    overall_level: float
    log_price_range: tuple[float, float]

    @classmethod
    def fit(cls, valid_orders: DataFrame) -> "PriceModel":
        """Fit on typed orders in a single scan; all later steps use per-product aggregates."""
        quantity = col("quantity")
        tier = greatest(
            lit(1),
            *(when(quantity >= threshold, threshold) for threshold in VOLUME_TIERS),
        )
        month = _month_index(col("order_date"))
        summary = (
            valid_orders.filter("unit_price > 0")
            .groupBy(
                "product_name", "category", tier.alias("tier"), month.alias("month")
            )
            .agg(count("*").alias("n"), avg(log("unit_price")).alias("log_price"))
        )
        with Scratch(valid_orders.sparkSession, "price-cells") as scratch:
            price_stats = scratch.materialize(summary)
            effects = _fit_effects(price_stats)
            residual = col("log_price") - effects.total(col("tier"), col("month"))
            level = F.sum(residual * col("n")) / F.sum("n")

            def compute_levels(key: str) -> DataFrame:
                return materialize(
                    price_stats.groupBy(key).agg(level.alias(f"{key}_level")), "prices"
                )

            level_jobs = [
                partial(compute_levels, key) for key in ("product_name", "category")
            ]
            overall = price_stats.agg(level, F.min("log_price"), F.max("log_price"))
            product_levels, category_levels, overall_stats = run_concurrently(
                valid_orders.sparkSession, [*level_jobs, overall.first]
            )
        overall_level, min_log_price, max_log_price = (
            stat or 0.0 for stat in overall_stats
        )
        return cls(
            effects,
            product_levels,
            category_levels,
            overall_level,
            (min_log_price, max_log_price),
        )

    def score(self, sales: DataFrame, factor: float = ANOMALY_FACTOR) -> DataFrame:
        """Return the expected price and an anomaly flag for each raw row with a positive price."""
        effect = self.effects.total(col("units"), col("month"))
        parsed = sales.select(
            "row_id",
            "product_name",
            "category",
            parse_number("unit_price").alias("price"),
            parse_number_prefix("quantity").alias("units"),
            _month_index(parse_date("order_date")).alias("month"),
        ).filter("price > 0")
        with_product = adaptive_lookup_join(
            parsed, self.product_levels, ["product_name"]
        )
        with_levels = adaptive_lookup_join(
            with_product, self.category_levels, ["category"]
        )
        level = coalesce(
            "product_name_level", "category_level", lit(self.overall_level)
        )
        price = col("price")
        expected = col("expected_price")
        clamped_price = exp(clamp("log_price", *self.log_price_range))
        return (
            with_levels.withColumn("log_price", level + effect)
            .select("row_id", "price", clamped_price.alias("expected_price"))
            .withColumn(
                "is_anomaly", (price > factor * expected) | (price < expected / factor)
            )
        )


def _month_index(date_column: Column) -> Column:
    return year(date_column) * 12 + F.month(date_column)


def _fit_effects(price_stats: DataFrame) -> PriceEffects:
    """Fit least squares on values demeaned per product, which removes product fixed effects."""
    first_month, last_month, observed_tiers = price_stats.agg(
        F.min("month"), F.max("month"), collect_set("tier")
    ).first()
    if first_month is None:
        return PriceEffects({}, 0.0, 0, 0)
    tiers = sorted(observed_tiers)[1:]
    # Each window partition has one row per tier and month, regardless of the product's order count.
    product_window = Window.partitionBy("product_name", "category")

    def demean(value: Column) -> Column:
        return value - F.sum(value * col("n")).over(product_window) / F.sum("n").over(
            product_window
        )

    features = [
        col("month"),
        *((col("tier") >= threshold).cast("int") for threshold in tiers),
    ]
    demeaned = price_stats.select(
        array_to_vector(array(*map(demean, features))).alias("features"),
        demean(col("log_price")).alias("label"),
        "n",
    )
    model = LinearRegression(weightCol="n", regParam=_RIDGE_PENALTY).fit(demeaned)
    trend, *steps = map(float, model.coefficients.toArray())
    return PriceEffects(
        dict(zip(tiers, steps, strict=True)), trend, first_month, last_month
    )
