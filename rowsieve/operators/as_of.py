"""Point-in-time (as-of) lookups against a version history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def get_max_as_of(
    lookups: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """Return each value's maximum as of each distinct key and date (inclusive) in ``lookups``.

    Put the ordering field first in each value, as in ``struct(updated_at, email)``, and use null
    where a version has no value. The inputs are unioned rather than joined, then aggregated to one
    row per key and date, so even a hot key with a third of the rows has a small window partition.
    """
    requests = lookups.select(key, date_col).dropna().withColumn("_asked", lit(True))
    history = versions.select(
        key, date_col, *(value.alias(name) for name, value in values.items())
    )
    events = requests.unionByName(history, allowMissingColumns=True)
    daily = events.groupBy(key, date_col).agg(
        *(F.max(n).alias(n) for n in ("_asked", *values))
    )
    window = Window.partitionBy(key).orderBy(date_col)
    running_max = daily.withColumns({name: F.max(name).over(window) for name in values})
    return running_max.filter("_asked").drop("_asked")
