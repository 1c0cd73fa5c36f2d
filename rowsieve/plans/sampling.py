"""Estimate the quality score from a reproducible sample of the rows.

Duplicate detection also depends on rows outside the sample. Those rows contribute only a key hash
and their ``row_id``; their other columns are never read or shuffled.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    lit,
    min_by,
    struct,
    to_json,
    try_divide,
    xxhash64,
    zeroifnull,
)

from rowsieve.functions.draws import Dice
from rowsieve.operators.flagging import is_flagged
from rowsieve.plans import validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF
from rowsieve.sources.workspace import materialize


def estimate_score(
    sales: DataFrame,
    provinces: Provinces,
    fraction: float,
    seed: int,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return a single row with ``n_total``, ``n_sampled`` and ``estimated_score``.

    Sampling depends only on ``row_id`` and the seed. The sample is materialized once and validated
    against a price ceiling computed from the sample itself.
    """
    is_sampled = Dice("row_id", seed).chance("score sample", fraction)
    sample = materialize(
        sales.filter(is_sampled).select("row_id", *validation.CHECKED_COLUMNS), "sample"
    )
    ceiling = validation.price_ceiling(sample)
    flagged = validation.flag_stateless(sample, provinces, cutoff, ceiling)

    key_hash = xxhash64(to_json(struct(*validation.RECORD_KEY))).alias("record")
    sampled = flagged.select(key_hash, "row_id", (~is_flagged()).alias("passed"))
    unsampled = validation.with_price(sales.filter(~is_sampled)).select(
        key_hash, "row_id", lit(None)
    )
    stats_by_key = (
        sampled.union(unsampled)
        .groupBy("record")
        .agg(
            count("*").alias("n_total"),
            count("passed").alias("n_sampled"),
            min_by("passed", "row_id").alias("first_is_clean"),
        )
    )
    n_clean = count_if("first_is_clean")
    return stats_by_key.agg(
        *(
            zeroifnull(F.sum(column)).alias(column)
            for column in ("n_total", "n_sampled")
        ),
        try_divide(100 * n_clean, F.sum("n_sampled")).alias("estimated_score"),
    )
