"""Reference data for canonical province names and their aliases."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from rowsieve.functions.columns import array_of, map_of
from rowsieve.operators.vocabulary import Vocabulary
from rowsieve.sources.tables import read_table

NAMES_SCHEMA = "province string"
ALIASES_SCHEMA = "spelling string, province string, in_audit boolean"

# Defaults used when no lookup tables are provided: Canada's provinces and territories with their
# aliases, followed by the subset of aliases that the audit rules also map.
STANDARD_SPELLINGS = {
    "Ontario": ("ON", "ontario", "Ont.", "ONTARIO", "ont", "Ontatio"),
    "Quebec": ("QC", "quebec", "Que.", "QUEBEC", "Québec", "quecbec"),
    "British Columbia": (
        "BC",
        "british columbia",
        "B.C.",
        "BRITISH COLUMBIA",
        "Britsh Columbia",
    ),
    "Alberta": ("AB", "alberta", "Alta.", "ALBERTA", "Albeta"),
    "Manitoba": ("MB",),
    "Saskatchewan": ("SK",),
    "Nova Scotia": ("NS",),
    "New Brunswick": ("NB",),
    "Prince Edward Island": (),
    "Newfoundland and Labrador": (),
    "Northwest Territories": (),
    "Nunavut": (),
    "Yukon": (),
}
STANDARD_AUDIT_SPELLINGS = (
    "ON",
    "ontario",
    "Ont.",
    "ONTARIO",
    "QC",
    "quebec",
    "BC",
    "AB",
    "MB",
    "SK",
)


@dataclass(frozen=True, eq=False)
class Provinces:
    """Province name and alias lookup tables, with the vocabularies used by each rule set."""

    names: DataFrame
    aliases: DataFrame

    @cached_property
    def canonical(self) -> Vocabulary:
        """Vocabulary of canonical names only."""
        return Vocabulary(self.names.select("province"))

    @cached_property
    def for_validation(self) -> Vocabulary:
        """Vocabulary of canonical names and all their aliases."""
        aliases_df = self.aliases.select("spelling", "province")
        return Vocabulary(self.names.select("province"), aliases_df)

    @cached_property
    def for_audit(self) -> Vocabulary:
        """Vocabulary of only the aliases that the audit rules map."""
        return Vocabulary(
            aliases=self.aliases.filter("in_audit").select("spelling", "province")
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Provinces":
        """Load the ``provinces`` and ``province_aliases`` tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "provinces", NAMES_SCHEMA),
            read_table(spark, data_dir, "province_aliases", ALIASES_SCHEMA),
        )

    @classmethod
    def standard(cls, spark: SparkSession) -> "Provinces":
        """Build the lookup tables from the built-in defaults."""
        single_row_df = spark.range(1, numPartitions=1)
        names = array_of(list(STANDARD_SPELLINGS))
        alias_map = map_of(
            {
                alias: name
                for name, aliases in STANDARD_SPELLINGS.items()
                for alias in aliases
            }
        )
        aliases_df = single_row_df.select(
            explode(alias_map).alias("spelling", "province")
        )
        return cls(
            single_row_df.select(explode(names).alias("province")),
            aliases_df.withColumn(
                "in_audit", col("spelling").isin(*STANDARD_AUDIT_SPELLINGS)
            ),
        )
