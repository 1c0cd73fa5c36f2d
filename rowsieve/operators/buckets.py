"""Assign numeric values to ordered buckets."""

import bisect
import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when


def with_bucket(
    df: DataFrame, value: Column, edges: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of ``edges`` at or below ``value``, or null if it is null.

    ``edges`` must be finite and sorted in ascending order.
    """
    splits = sorted(set(edges))
    if not splits:
        return df.withColumn(output_col, when(value.isNotNull(), 0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_number", outputCol="_position"
    )
    # Adding zero normalises -0.0 to 0.0; the binary search would otherwise treat them as distinct.
    bucketed = bucketizer.transform(
        df.withColumn("_number", value.cast("double") + 0.0)
    )
    bucket = col("_position").cast("int")
    if len(splits) < len(edges):
        bucket = get(
            lit([0, *(bisect.bisect_right(edges, split) for split in splits)]), bucket
        )
    return bucketed.withColumn(output_col, bucket).drop("_number", "_position")
