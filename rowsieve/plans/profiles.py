"""Data profiling reports for the raw sales table."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, desc, inline, lit, struct, when

from rowsieve.functions.text import strip
from rowsieve.operators import distribution, profile
from rowsieve.plans import audit, repair, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF
from rowsieve.session import run_concurrently
from rowsieve.sources.workspace import materialize

MAX_PLAUSIBLE_PRICE, PRICE_BINS = 2000, 50
MAX_SPELLING_DISTANCE = 2


def top_provinces(
    sales: DataFrame, provinces: Provinces, limit: int = audit.TOP_N
) -> DataFrame:
    """Return the most frequent province spellings and whether each is canonical."""
    counts_df = audit.count_province_spellings(sales, provinces)
    return counts_df.orderBy(desc("n_rows"), "province").limit(limit)


def alias_suggestions(sales: DataFrame, provinces: Provinces) -> DataFrame:
    """Count each unknown province spelling and suggest a close canonical match, if any."""
    vocabulary = provinces.for_validation
    spellings_df = sales.select(strip("province").alias("spelling"))
    resolved_df = vocabulary.resolve(spellings_df, "spelling", "canonical")
    unmatched_df = resolved_df.filter("canonical IS NULL AND spelling <> ''")
    counts_df = profile.value_counts(unmatched_df, "spelling", "occurrences")
    suggestions_df = vocabulary.suggest(counts_df, MAX_SPELLING_DISTANCE)
    return suggestions_df.withColumnRenamed("suggestion", "suggested_province")


def price_histogram(sales: DataFrame, n_bins: int = PRICE_BINS) -> DataFrame:
    """Compute an equal-width histogram of prices within the plausible range.

    Without the range filter, a single outlier would push all other prices into the first bin.
    """
    return distribution.histogram(
        validation.with_price(sales), _plausible_price(), n_bins
    )


def price_box(sales: DataFrame) -> DataFrame:
    """Compute box plot statistics for positive prices, including outliers."""
    return _positive_price_box_stats(validation.with_price(sales)).withColumnRenamed(
        "n_values", "n_prices"
    )


def prices_before_and_after(
    sales: DataFrame, cutoff: date = DEFAULT_CUTOFF, n_bins: int = PRICE_BINS
) -> DataFrame:
    """Compute price histograms and box plot statistics before and after repair, with shared bins.

    Bin 0 holds non-positive prices and the last bin implausibly high ones; both have null edges.
    """
    is_kept = (col("disposition") == repair.KEPT).alias("kept")
    routed_df = repair.route_sales(sales, cutoff).select("price_num", is_kept)
    prices = materialize(routed_df.filter("price_num IS NOT NULL"), "prices")

    def compute_histogram() -> DataFrame:
        inner_bins = distribution.histogram(
            prices, _plausible_price(), n_bins, {"n_kept": col("kept")}
        )
        outer_bins = _outer_bins(prices, n_bins)
        return materialize(
            inner_bins.unionByName(outer_bins, allowMissingColumns=True), "price-bins"
        )

    def collect_stats(df: DataFrame) -> list[Column]:
        stats = _positive_price_box_stats(df).drop("n_values")
        return [
            lit(value).cast(dtype).alias(name)
            for value, (name, dtype) in zip(stats.first(), stats.dtypes)
        ]

    jobs = [
        compute_histogram,
        partial(collect_stats, prices),
        partial(collect_stats, prices.filter("kept")),
    ]
    bins, raw_stats, repaired_stats = run_concurrently(sales.sparkSession, jobs)
    bin_cols = ("bin_no", "bin_lo", "bin_hi")
    before_df = bins.select(
        lit("before").alias("stage"), *bin_cols, "n_rows", *raw_stats
    )
    return before_df.union(
        bins.select(lit("after"), *bin_cols, "n_kept", *repaired_stats)
    )


def _plausible_price() -> Column:
    price = col("price_num")
    return when((price > 0) & (price < MAX_PLAUSIBLE_PRICE), price)


def _positive_price_box_stats(prices: DataFrame) -> DataFrame:
    return distribution.box_stats(prices, when(col("price_num") > 0, col("price_num")))


def _outer_bins(prices: DataFrame, n_bins: int) -> DataFrame:
    price = col("price_num")
    bins = (
        struct(
            lit(bin_no).alias("bin_no"),
            count_if(in_bin).alias("n_rows"),
            count_if(in_bin & col("kept")).alias("n_kept"),
        )
        for bin_no, in_bin in (
            (0, price <= 0),
            (n_bins + 1, price >= MAX_PLAUSIBLE_PRICE),
        )
    )
    return prices.agg(array(*bins).alias("bins")).select(inline("bins"))
