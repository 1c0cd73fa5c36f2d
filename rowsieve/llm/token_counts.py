"""Count tokens with a transducer, composing per-chunk state maps in a parallel prefix scan.

Texts are split at fixed offsets, even mid-word. A chunk's entry state is unknown, so the transducer
runs from every state that is possible given the preceding text. This produces a state map from each
entry state to its exit state and token count. Maps compose associatively. The scan reduces blocks
of chunks, scans the block totals, and then performs a down-sweep within each block.

Single-chunk texts are counted without a shuffle. Only the chunks of longer texts are shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
)

from rowsieve.llm.arrays import to_object_array, share
from rowsieve.llm.expressions import let, array_scan, text_digest, sanitize_text
from rowsieve.llm.transducer import START, BpeTokenCounter
from rowsieve.sources.workspace import materialize

CHUNK_CHARS = 16_384
# Two levels of this fan-in cover all chunks of the longest string that Spark can store.
BLOCK_CHUNKS = 512

CHUNKS_TYPE = pa.list_(pa.struct({"context": pa.binary(), "body": pa.binary()}))
STATE_MAP_TYPE = pa.list_(
    pa.struct({"entry": pa.binary(), "exit": pa.binary(), "tokens": pa.int64()})
)
STATE_MAP_DDL = "array<struct<entry:binary,exit:binary,tokens:bigint>>"
TEXT_KEY = ("doc_id", "digest", "n_bytes", "repeats")


def count_tokens(
    docs_df: DataFrame,
    transducer: BpeTokenCounter,
    chunk_chars: int = CHUNK_CHARS,
    block_chunks: int = BLOCK_CHUNKS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``chunk_tokens`` for each input row.

    ``chunk_tokens`` holds the cumulative token count at the end of each chunk, which shows where a
    long text exceeds a token budget. Null texts are treated as empty and have no tokens. Duplicate
    rows and rows with a null id are preserved. Other columns are ignored.
    """
    transducer_bc = share(docs_df.sparkSession, transducer)
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    texts_df = texts_df.withColumn("n_bytes", octet_length("text").cast("long"))
    is_short = col("n_bytes") < chunk_chars

    @arrow_udf("long")
    def count_unchunked(batch: pa.Array) -> pa.Array:
        counter = transducer_bc.value
        counts = (
            counter.run(START, counter.prepare(text.as_py()))[1] for text in batch
        )
        return pa.array(counts, pa.int64())

    short_df = texts_df.filter(is_short).select(
        "doc_id", "n_bytes", array(count_unchunked("text"))
    )
    maps_df = materialize(
        _build_state_maps(texts_df.filter(~is_short), transducer_bc, chunk_chars),
        "state-maps",
    )
    scanned_df = _prefix_scan(maps_df, block_chunks)
    exploded_df = scanned_df.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    counts_df = exploded_df.select("doc_id", "n_bytes", "chunk_tokens").union(short_df)
    n_tokens = element_at("chunk_tokens", -1).alias("n_tokens")
    return counts_df.select("doc_id", "n_bytes", n_tokens, "chunk_tokens")


def compose(first: Column, second: Column) -> Column:
    """Compose the state maps of two consecutive spans. Unmatched transitions get a null exit."""

    def extend_transition(step: Column) -> Column:
        matched = get(
            F.filter(second, lambda candidate: candidate["entry"] == step["exit"]), 0
        )
        return let(
            matched,
            lambda next_step: _transition(
                step["entry"], next_step["exit"], step["tokens"] + next_step["tokens"]
            ),
        )

    return transform(first, extend_transition)


def _transition(entry_state: Column, exit_state: Column, tokens: Column) -> Column:
    return struct(
        entry_state.alias("entry"), exit_state.alias("exit"), tokens.alias("tokens")
    )


def _build_state_maps(
    texts_df: DataFrame, transducer_bc: Broadcast, chunk_chars: int
) -> DataFrame:
    """Return one row per chunk, with its state map.

    The shuffle that counts duplicate rows also distributes each text's chunks across partitions.
    """

    @arrow_udf("array<struct<context:binary,body:binary>>")
    def chunk_texts(batch: pa.Array) -> pa.Array:
        counter = transducer_bc.value
        prepared = (counter.prepare(text.as_py()) for text in batch)
        chunks = [
            [*_split_chunks(text, chunk_chars, counter.lookback)] for text in prepared
        ]
        return pa.array(chunks, CHUNKS_TYPE)

    @arrow_udf(STATE_MAP_DDL)
    def compute_state_map(contexts: pa.Array, bodies: pa.Array) -> pa.Array:
        counter = transducer_bc.value
        state_maps = [
            counter.state_map(
                counter.possible_states(_decode_utf8(context)), _decode_utf8(body)
            )
            for context, body in zip(to_object_array(contexts), to_object_array(bodies))
        ]
        return pa.array(state_maps, STATE_MAP_TYPE)

    chunks_df = texts_df.select(
        "doc_id",
        text_digest().alias("digest"),
        "n_bytes",
        posexplode_outer(chunk_texts("text")).alias("chunk", "content"),
    )
    deduplicated_df = chunks_df.groupBy(chunks_df.columns).agg(
        count("*").alias("repeats")
    )
    chunk_map = compute_state_map("content.context", "content.body")
    return deduplicated_df.select(*TEXT_KEY, "chunk", chunk_map.alias("map"))


def _split_chunks(text: str, size: int, lookback: int) -> Iterator[tuple[bytes, bytes]]:
    for start in range(0, len(text), size):
        yield _encode_utf8(text[max(0, start - lookback) : start]), _encode_utf8(
            text[start : start + size]
        )


def _encode_utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _decode_utf8(data: bytes) -> str:
    return data.decode("utf-8", "surrogatepass")


def _prefix_scan(maps_df: DataFrame, block_chunks: int) -> DataFrame:
    """Return one row per text, with the cumulative token count at the end of each chunk."""

    def collect_sorted(order_col: str, value: Column) -> Column:
        return sort_array(collect_list(struct(order_col, value.alias("value"))))[
            "value"
        ]

    def drop_first(values: Column) -> Column:
        return F.slice(values, 2, block_chunks)

    chunk_maps = col("maps")
    blocks_df = maps_df.groupBy(
        *TEXT_KEY, floor(col("chunk") / block_chunks).alias("block")
    ).agg(collect_sorted("chunk", col("map")).alias("maps"))
    # Wrap the join key in a struct so that rows with a null id still match.
    blocks_df = blocks_df.select(struct(*TEXT_KEY).alias("text"), "block", "maps")

    block_map = aggregate(drop_first(chunk_maps), chunk_maps[0], compose)
    initial_map = array(_transition(lit(START), lit(START), lit(0))).cast(STATE_MAP_DDL)
    prefixes = array_scan(
        collect_sorted("block", block_map), initial_map, compose
    ).alias("prefixes")
    prefixes_df = blocks_df.groupBy("text").agg(prefixes)
    prefixes_df = prefixes_df.select(
        "text", posexplode("prefixes").alias("block", "before")
    )

    chunk_prefixes = drop_first(array_scan(chunk_maps, col("before"), compose))
    token_counts = transform(chunk_prefixes, lambda prefix: prefix[0]["tokens"])
    by_text = blocks_df.join(prefixes_df, ["text", "block"]).groupBy("text")
    counts_df = by_text.agg(
        flatten(collect_sorted("block", token_counts)).alias("chunk_tokens")
    )
    return counts_df.select("text.*", "chunk_tokens")
