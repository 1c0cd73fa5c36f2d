"""Queries that run the corpus operators with production settings on a data directory's tables.

Each query takes ``(spark, data_dir)``. Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from rowsieve.llm import jaccard
from rowsieve.llm.arrays import configure_arrow_batch_size
from rowsieve.llm.expressions import text_digest, sanitize_text
from rowsieve.llm.packing import pack_documents
from rowsieve.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from rowsieve.llm.pii import find_pii
from rowsieve.llm.quality import apply_quality_rules, measure_quality
from rowsieve.llm.segments import load_byte_level_encoder, resolve_vocabulary_path
from rowsieve.llm.sharding import assign_shards
from rowsieve.llm.token_counts import count_tokens
from rowsieve.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from rowsieve.llm.transducer import BpeTokenCounter
from rowsieve.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

TOKEN_LIMIT = 2048
NUM_SHARDS = 16
END_ID = 0
HOLDOUT_MODULUS = 5
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return read_table(spark, data_dir, "documents")


def is_held_out() -> Column:
    """Return whether a row's label is held out from training for model evaluation."""
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~is_held_out()))


def evaluate_quality(docs: DataFrame) -> DataFrame:
    """Compute each document's quality metrics and apply the default rules."""
    encoder = load_byte_level_encoder(resolve_vocabulary_path(BYTE_VOCABULARY))
    return apply_quality_rules(
        measure_quality(docs, encoder, PieceCodec(resolve_vocabulary_path(PIECE_MODEL)))
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with its ids and checksum."""
    pieces = pack_documents(
        docs, load_byte_level_encoder(resolve_vocabulary_path(BYTE_VOCABULARY)), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    sequence_cols = ("sequence_id", "offset", "sequence_cost")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *sequence_cols, "ids"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, Jaccard >= 0.75)."""
    configure_arrow_batch_size(spark)
    return jaccard.jaccard_join(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated toxicity probability, prediction and holdout flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging documents over the 2048-token context limit."""
    counter = BpeTokenCounter(resolve_vocabulary_path(WORD_VOCABULARY))
    counts = count_tokens(read_documents(spark, data_dir), counter)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return assign_shards(
        docs.withColumn("text_crc32", crc32(sanitize_text())), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, fertility metrics and quality filter result."""
    results = evaluate_quality(read_documents(spark, data_dir)).drop("digest")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    leading_cols = ("doc_id", *count_cols, "base_failed", "kept")
    return results.select(
        *leading_cols, *(c for c in results.columns if c not in leading_cols)
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1024-token sequences."""
    return build_packed_pieces(read_documents(spark, data_dir)).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check whether decoding restores its text."""
    codec = PieceCodec(resolve_vocabulary_path(PIECE_MODEL))
    return decode_pieces(
        encode_pieces(read_documents(spark, data_dir), codec), codec
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
        (text_digest() == col("digest")).alias("round_trip"),
    )
