"""Quality rules based on tokenizer fertility.

A tokenizer trained on high-quality text encodes similar text compactly. Low-quality text needs more
tokens per character, triggers byte fallback, or repeats a few tokens. Metrics are computed with a
byte-level BPE and a SentencePiece vocabulary. Typical values vary by language and script, so each
group gets a tolerance band around the median of its distinct texts, and outliers are rejected.

Two base rules apply first: a minimum word count, and a limit on words in repeated trigrams.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    percentile,
    size,
    struct,
    when,
)

from rowsieve.llm.arrays import (
    count_per_row,
    flatten_bytes,
    flatten_lists,
    to_object_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    share,
    split_words,
    text_slices,
)
from rowsieve.llm.expressions import text_digest, sanitize_text
from rowsieve.llm.pieces import PieceCodec
from rowsieve.llm.segments import SegmentEncoder
from rowsieve.operators.skew import adaptive_lookup_join
from rowsieve.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
# Entropy grows with text length, so it is averaged over windows of this many tokens.
ENTROPY_TOKENS = 64
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

# Maps the first code point of each Unicode range to its dominant script.
SCRIPT_STARTS = {
    0x0080: "none",
    0x00C0: "latin",
    0x00D7: "none",
    0x00D8: "latin",
    0x00F7: "none",
    0x00F8: "latin",
    0x02B0: "none",
    0x0370: "greek",
    0x0400: "cyrillic",
    0x0530: "armenian",
    0x0590: "hebrew",
    0x0600: "arabic",
    0x0900: "indic",
    0x0E00: "thai",
    0x0E80: "other",
    0x1E00: "latin",
    0x1F00: "greek",
    0x2000: "none",
    0x3040: "cjk",
    0xA000: "other",
    0xAC00: "hangul",
    0xE000: "none",
}
SCRIPTS = tuple(dict.fromkeys(SCRIPT_STARTS.values()))

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, chars_per_token double, letters_per_piece double, byte_share double, "
    "token_entropy double"
)


@dataclass(frozen=True)
class ToleranceBand:
    """Allowed deviation of a metric from its group's median.

    Each side extends ``deviations`` robust standard deviations, with a minimum of ``below`` or
    ``above`` times the median plus ``slack``, so that many near-duplicates can't collapse the band.
    ``None`` leaves that side unbounded.
    """

    measure: str
    below: float | None
    above: float | None
    slack: float = 0.0
    deviations: float = 5.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and tolerance bands for quality filtering.

    A language with fewer than ``min_group`` distinct texts in a script falls back to the script's
    bands. If the script also has too few, only the base rules apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_group: int = 30
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand("chars_per_token", below=0.15, above=0.4),
        ToleranceBand("letters_per_piece", below=0.12, above=0.4),
        ToleranceBand("byte_share", below=None, above=1.0, slack=0.05),
        ToleranceBand("token_entropy", below=0.07, above=None),
    )


def measure_quality(
    docs: DataFrame, encoder: SegmentEncoder, codec: PieceCodec
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``digest`` (text MD5) and ``METRICS_SCHEMA`` columns per row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. Digits count as letters in ``letters_per_piece``. ``byte_share`` excludes
    whitespace bytes, and ``token_entropy`` is 1 if no window repeats a token. All numeric metrics
    are 0 for null or empty texts. ``lang`` is null if the input has no such column, and other
    columns are ignored.
    """
    tokenizers_bc = share(docs.sparkSession, (encoder, codec))

    @arrow_udf(METRICS_SCHEMA)
    def compute_batch_metrics(batch: pa.Array) -> pa.Array:
        parts = [
            _compute_metrics(batch[rows], *tokenizers_bc.value)
            for rows in text_slices(batch)
        ]
        return pa.concat_arrays(parts)

    lang = col("lang") if "lang" in docs.columns else lit(None)
    return docs.select(
        "doc_id",
        lang.cast("string").alias("lang"),
        text_digest().alias("digest"),
        compute_batch_metrics(sanitize_text()).alias("measures"),
    ).select("doc_id", "lang", "digest", "measures.*")


def apply_quality_rules(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``outside`` (names of out-of-range metrics) and ``kept`` to every row.

    Band limits are inclusive. Duplicate texts count once when fitting the bands. Texts without
    letters have no detectable script and are rejected.
    """
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    flagged = materialize(
        metrics.withColumn("base_failed", too_short | repetitive), "quality"
    )
    grouped = flagged.withColumn("group", concat_ws("/", "script", "lang"))
    bands = materialize(_fit_bands(grouped, rules), "bands")
    with_lang_bands = adaptive_lookup_join(
        grouped, bands.toDF("group", "own"), ["group"]
    )
    with_bands = adaptive_lookup_join(
        with_lang_bands, bands.toDF("script", "wider"), ["script"]
    )

    limits = coalesce("own", "wider")
    metric_names = [band.measure for band in rules.bands]
    violations = (
        when(~col(n).between(limits[n][0], limits[n][1]), n) for n in metric_names
    )
    failures = array_compact(
        array(when(col("script") == "none", "script"), *violations)
    )
    evaluated = with_bands.select(*flagged.columns, failures.alias("outside"))
    return evaluated.withColumn("kept", ~col("base_failed") & (size("outside") == 0))


def _fit_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute band limits for each script and "script/language" group with enough texts.

    Quartiles are exact on values rounded to three decimal places, which keeps each group's
    aggregation state to a small histogram.
    """

    def compute_limits(band: ToleranceBand) -> Column:
        quartiles = percentile(F.round(band.measure, 3), [0.25, 0.5, 0.75])
        spread = band.deviations * (quartiles[2] - quartiles[0]) / IQR_PER_STDDEV
        lower_margin, upper_margin = (
            (
                lit(np.inf)
                if fraction is None
                else greatest(spread, fraction * quartiles[1] + band.slack)
            )
            for fraction in (band.below, band.above)
        )
        return array(quartiles[1] - lower_margin, quartiles[1] + upper_margin).alias(
            band.measure
        )

    groups = explode(array("script", "group")).alias("group")
    metric_names = (band.measure for band in rules.bands)
    distinct = (
        metrics.where("NOT base_failed")
        .select(groups, "digest", *metric_names)
        .distinct()
    )
    fitted = distinct.groupBy("group").agg(
        count("*").alias("texts"),
        struct(*map(compute_limits, rules.bands)).alias("limits"),
    )
    return fitted.where(col("texts") >= rules.min_group).drop("texts")


def _compute_metrics(
    texts: pa.Array, encoder: SegmentEncoder, codec: PieceCodec
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    n_chars = np.diff(offsets) - count_per_row(data & 0xC0 == 0x80, offsets)
    letter_counts = _count_letters_by_script(data, offsets)
    n_digits = count_per_row((data >= ord("0")) & (data <= ord("9")), offsets)
    _, words, word_offsets = split_words(texts)
    token_ids, token_offsets = flatten_lists(encoder(texts))
    piece_ids, piece_offsets = flatten_lists(codec.encode(texts))
    fallback_ids = np.delete(codec.lattice.byte_ids, [*WHITE_SPACE])
    n_pieces = np.maximum(np.diff(piece_offsets), 1)
    metrics = {
        "n_words": np.diff(word_offsets),
        "word_chars": n_chars - count_per_row(_isin(data, WHITE_SPACE), offsets),
        "n_symbols": count_per_row(_isin(data, SYMBOLS), offsets),
        "n_dup_lines": [
            *map(_count_duplicate_lines, to_object_array(texts.cast(pa.binary())))
        ],
        "n_repeat_words": _count_repeated_words(words, word_offsets),
        "script": np.array(SCRIPTS)[letter_counts.argmax(axis=1)],
        "chars_per_token": n_chars / np.maximum(np.diff(token_offsets), 1),
        "letters_per_piece": (letter_counts.sum(axis=1) + n_digits) / n_pieces,
        "byte_share": count_per_row(_isin(piece_ids, fallback_ids), piece_offsets)
        / n_pieces,
        "token_entropy": _relative_entropy(token_ids, token_offsets),
    }
    return pa.record_batch(metrics).to_struct_array()


def _isin(values: np.ndarray, targets: Sequence[int]) -> np.ndarray:
    lookup = np.zeros(max(targets) + 2, bool)
    lookup[[*targets]] = True
    return lookup.take(values, mode="clip")


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text.

    N-grams are extended one word at a time, pruning those that occur only once in their text.
    """
    rows = offsets_to_row_indices(offsets)
    start = np.arange(len(words))
    ngram_ids = rows
    end = offsets[1:][rows]
    for length in range(3):
        in_bounds = start + length < end[start]
        start = start[in_bounds]
        ngram_ids, _ = pd.factorize(
            ngram_ids[in_bounds] * (len(words) + 1) + words[start + length]
        )
        repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        start = start[repeated]
        ngram_ids = ngram_ids[repeated]
    covered = np.zeros(len(words), bool)
    covered[start[:, None] + np.arange(3)] = True
    return count_per_row(covered, offsets)


def _count_letters_by_script(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's letters per script, classifying them by their first two UTF-8 bytes."""
    prefixes = [int.from_bytes(chr(code).encode()[:2]) for code in SCRIPT_STARTS]
    script_ids = np.array([SCRIPTS.index(name) for name in SCRIPT_STARTS.values()])
    lead = np.flatnonzero(data >= 0xC2)
    ranges = (
        np.searchsorted(
            prefixes, 256 * data[lead].astype(int) + data[lead + 1], "right"
        )
        - 1
    )
    counts = np.zeros((len(offsets) - 1, len(SCRIPTS)), np.int64)
    np.add.at(
        counts, (np.searchsorted(offsets, lead, "right") - 1, script_ids[ranges]), 1
    )
    lower = data | 0x20
    n_other_bytes = count_per_row((lower < ord("a")) | (lower > ord("z")), offsets)
    counts[:, SCRIPTS.index("latin")] += np.diff(offsets) - n_other_bytes
    counts[:, SCRIPTS.index("none")] = 0
    return counts


def _relative_entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each text's normalized token entropy, averaged over windows.

    The last window overlaps the previous one so that it is full-sized.
    """
    lengths = np.diff(offsets)
    first_window = lengths_to_offsets(-(-lengths // ENTROPY_TOKENS))
    rows = offsets_to_row_indices(first_window)
    sizes = np.minimum(lengths, ENTROPY_TOKENS)[rows]
    starts = np.minimum(
        (np.arange(len(rows)) - first_window[rows]) * sizes, lengths[rows] - sizes
    )
    bounds = lengths_to_offsets(sizes)
    window_ids = offsets_to_row_indices(bounds)
    positions = (
        np.arange(len(window_ids)) + (offsets[rows] + starts - bounds[:-1])[window_ids]
    )
    runs = run_offsets(np.sort(window_ids << 32 | ids[positions]))
    run_window_ids = window_ids[runs[:-1]]
    probs = np.diff(runs) / sizes[run_window_ids]
    bits = np.bincount(rows[run_window_ids], -probs * np.log2(probs), len(lengths))
    return (
        bits
        / np.maximum(np.diff(first_window), 1)
        / np.log2(np.clip(lengths, 2, ENTROPY_TOKENS))
    )
