"""Map the spellings of a categorical value to canonical names."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    levenshtein,
    lit,
    sequence,
    try_element_at,
)

from rowsieve.functions.columns import ColumnLike, as_column, map_of
from rowsieve.functions.text import lower_ascii
from rowsieve.operators.duplicates import keep_first
from rowsieve.operators.skew import broadcast_if_small, adaptive_lookup_join

MAX_INLINE_ENTRIES = 256


class Vocabulary:
    """A lookup built from canonical names, their aliases, or both.

    ``names`` has one column. ``aliases`` has two: a spelling and its canonical name. A canonical
    name always maps to itself, even if it is also listed as an alias.

    A small vocabulary is inlined as a map literal, which avoids a join and is pruned from queries
    that don't use it. A larger one uses a lookup join.
    """

    def __init__(
        self, names: DataFrame | None = None, aliases: DataFrame | None = None
    ) -> None:
        entry_dfs = []
        if names is not None:
            entry_dfs.append(names.select(names[0], names[0], lit(False)))
        if aliases is not None:
            entry_dfs.append(aliases.select(aliases[0], aliases[1], lit(True)))
        if not entry_dfs:
            raise ValueError("a vocabulary needs names, aliases or both")
        combined_df = (
            entry_dfs[0] if len(entry_dfs) == 1 else entry_dfs[0].union(entry_dfs[1])
        )
        self._entries = combined_df.toDF("spelling", "canonical", "is_alias")

    def resolve(self, df: DataFrame, text: ColumnLike, into: str) -> DataFrame:
        """Add column ``into`` with the canonical name of ``text``, or null if no exact match."""
        if self._inline is not None:
            return df.withColumn(into, try_element_at(self._inline, text))
        deduped_df = keep_first(self._entries, ["spelling"], ["is_alias", "canonical"])
        lookup_df = deduped_df.select("spelling", "canonical").toDF("_spelling", into)
        keyed_df = df.drop(into).withColumn("_spelling", as_column(text))
        return adaptive_lookup_join(keyed_df, lookup_df, ["_spelling"]).drop(
            "_spelling"
        )

    def suggest(self, spellings_df: DataFrame, max_distance: int) -> DataFrame:
        """Fuzzy match each distinct ``spelling`` to the closest canonical name by edit distance.

        Matching ignores ASCII case, and ties go to the name that sorts first. ``suggestion`` and
        ``distance`` are null if no name is within ``max_distance``. Strings whose lengths differ
        by more than that can't match, so length is used as the join key.
        """
        length = F.length("canonical")
        names_df = self._entries.filter("NOT is_alias").select(
            col("canonical").alias("suggestion"),
            explode(sequence(length - max_distance, length + max_distance)).alias(
                "_length"
            ),
        )
        distance = levenshtein(lower_ascii("spelling"), lower_ascii("suggestion"))
        join_condition = (F.length("spelling") == col("_length")) & (
            distance <= max_distance
        )
        candidates_df = spellings_df.join(
            broadcast_if_small(names_df), join_condition, "left"
        )
        scored_df = candidates_df.withColumn("distance", distance)
        return keep_first(scored_df, ["spelling"], ["distance", "suggestion"]).drop(
            "_length"
        )

    @cached_property
    def _inline(self) -> Column | None:
        rows = self._entries.coalesce(1).take(MAX_INLINE_ENTRIES + 1)
        if len(rows) > MAX_INLINE_ENTRIES:
            return None
        mapping: dict[str, str] = {}
        for row in sorted(rows, key=lambda row: (row.is_alias, row.canonical)):
            mapping.setdefault(row.spelling, row.canonical)
        return map_of(mapping)
