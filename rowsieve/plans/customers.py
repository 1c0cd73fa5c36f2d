"""Entity resolution for the customer master table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lower, when

from rowsieve.functions.text import matches, strip
from rowsieve.operators.components import connected_components, build_star_edges
from rowsieve.plans.sales import EMAIL_PATTERN, PHONE_PATTERN


def normalize_contact(column: str, pattern: str) -> Column:
    """Return the stripped, lowercased contact value, or null if it doesn't match ``pattern``."""
    stripped = strip(column)
    return when(matches(stripped, pattern), lower(stripped))


def cluster_by_contact(customers: DataFrame) -> DataFrame:
    """Cluster customer IDs linked directly or transitively by a shared email or phone number.

    All stored versions of a customer record are included. There is no limit on how many customers
    a single contact value can link.
    """
    contacts = array(
        normalize_contact("email", EMAIL_PATTERN),
        normalize_contact("phone", PHONE_PATTERN),
    )
    contacts_df = customers.select("customer_id", explode(contacts).alias("contact"))
    edges = build_star_edges(
        contacts_df.filter("contact IS NOT NULL"), ["contact"], "customer_id"
    )
    return connected_components(customers.select("customer_id").distinct(), edges)
