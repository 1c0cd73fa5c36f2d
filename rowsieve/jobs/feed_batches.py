"""Split a stored feed's unloaded messages into batches by ascending message id.

A file can arrive after others with higher ids, so a high-water mark can't track progress. Instead,
each batch records its exact message ids in a bitmap of 64-bit words.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    expr,
    lit,
    shiftright,
    struct,
    zeroifnull,
)

from rowsieve.sources.batches import BatchStore, Table

LOADED = Table("loaded", "word bigint, bits bigint")
_WORD_BITS = 6


def build_loaded_bitmap(messages: DataFrame) -> DataFrame:
    """Encode the message ids as ``LOADED`` bitmap rows. Commit these together with the batch."""
    return messages.groupBy(_word_index().alias("word")).agg(
        bit_or(_bit_mask()).alias("bits")
    )


def filter_unloaded(messages: DataFrame, store: BatchStore) -> DataFrame:
    """Return the messages that are not in any committed batch. The input must be deduplicated."""
    joined = messages.join(
        _read_loaded_bitmap(messages, store), _word_index() == col("word"), "left"
    )
    return joined.filter(_unloaded_bits(_bit_mask()) != 0).select(*messages.columns)


def pending_batches(
    feed: DataFrame, store: BatchStore, n_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(name, messages)`` for up to ``n_batches`` equal id ranges covering all unloaded ids.

    Each batch scans only its own range of the feed's files and may include already loaded messages.
    """
    if n_batches < 1:
        raise ValueError("there must be at least one batch")
    bitmaps = build_loaded_bitmap(feed).join(
        _read_loaded_bitmap(feed, store), "word", "left"
    )
    pending_bitmap = bitmaps.select(
        "word", _unloaded_bits(col("bits")).alias("bits")
    ).filter("bits <> 0")
    first_word, last_word = pending_bitmap.agg(
        F.min(struct("*")), F.max(struct("*"))
    ).first()
    if first_word is None:
        return
    min_id = min(_ids(*first_word))
    max_id = max(_ids(*last_word))
    range_size = (max_id - min_id) // n_batches + 1
    for start in range(min_id, max_id + 1, range_size):
        end = min(start + range_size - 1, max_id)
        yield f"messages_{start}_to_{end}", feed.filter(
            col("message_id").between(start, end)
        )


def _read_loaded_bitmap(messages: DataFrame, store: BatchStore) -> DataFrame:
    """Read the loaded bitmap for the messages' id range, pushing the filter down to the scan."""
    min_index, max_index = messages.agg(
        F.min(_word_index()), F.max(_word_index())
    ).first()
    words_in_range = store.read(LOADED).filter(
        col("word").between(lit(min_index), lit(max_index))
    )
    return words_in_range.groupBy("word").agg(bit_or("bits").alias("seen"))


def _word_index() -> Column:
    return shiftright("message_id", _WORD_BITS)


def _bit_mask() -> Column:
    return expr(f"shiftleft(1L, int(message_id & {2**_WORD_BITS - 1}))")


def _unloaded_bits(bits: Column) -> Column:
    return bits.bitwiseAND(bitwise_not(zeroifnull("seen")))


def _ids(word_index: int, bits: int) -> list[int]:
    return [
        (word_index << _WORD_BITS) + offset
        for offset in range(2**_WORD_BITS)
        if bits >> offset & 1
    ]
