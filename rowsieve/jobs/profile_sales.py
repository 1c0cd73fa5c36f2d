"""Write the small profile tables used for the charts in a data quality report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from rowsieve.operators.profile import missing_profile
from rowsieve.operators.type_inference import infer_types
from rowsieve.plans import profiles, repair
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, RAW_COLUMNS, SALES_COLUMNS
from rowsieve.session import run_concurrently
from rowsieve.sources.csv import NULL_TOKENS
from rowsieve.sources.tables import require_columns, store_table


def write_profiles(
    sales: DataFrame,
    provinces: Provinces,
    output_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> dict[str, DataFrame]:
    """Write each profile to its own subdirectory of ``output_dir`` and return them by name."""
    require_columns(sales, RAW_COLUMNS)
    builders = {
        "missing_values": partial(missing_profile, sales, SALES_COLUMNS),
        "top_provinces": partial(profiles.top_provinces, sales, provinces),
        "alias_suggestions": partial(profiles.alias_suggestions, sales, provinces),
        "price_histogram": partial(profiles.price_histogram, sales),
        "price_box": partial(profiles.price_box, sales),
        "before_after": partial(repair.before_and_after, sales, cutoff),
        "prices_before_after": partial(profiles.prices_before_and_after, sales, cutoff),
        "column_types": partial(infer_types, sales, SALES_COLUMNS, NULL_TOKENS),
    }

    def write_profile(name: str) -> tuple[str, DataFrame]:
        return name, store_table(builders[name](), f"{output_dir}/{name}")

    return dict(
        run_concurrently(
            sales.sparkSession, [partial(write_profile, name) for name in builders]
        )
    )
