"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the previous stage's output. All stages but
the last preserve the columns of ``docs``. Each result is materialized as Parquet in shared storage,
so executor loss never recomputes an earlier stage. Empty input produces empty output.

Usage: ``python corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from rowsieve.functions.columns import unique_column_name
from rowsieve.llm import queries
from rowsieve.llm.arrays import configure_arrow_batch_size
from rowsieve.llm.expressions import text_digest
from rowsieve.llm.jaccard import drop_near_duplicates
from rowsieve.llm.packing import assemble_sequences
from rowsieve.llm.pii import redact_pii
from rowsieve.llm.toxicity import THRESHOLD
from rowsieve.operators.skew import broadcast_if_small
from rowsieve.session import build_session
from rowsieve.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labels in ``sf_dir``.

    Null text is scored as an empty string.
    """
    configure_arrow_batch_size(spark)
    score_col = unique_column_name(docs, "score")
    scored_df = queries.train_toxicity_model(docs, sf_dir).score(docs, into=score_col)
    return scored_df.filter(col(score_col) < THRESHOLD).drop(score_col)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules. Null or empty text fails the minimum word count.

    The join key is the ID plus the text digest, so valid rows sharing a rejected row's ID are kept.
    """
    configure_arrow_batch_size(spark)
    key_col = unique_column_name(docs, "row")
    rejected_df = queries.evaluate_quality(docs).filter("NOT kept")
    rejected_df = materialize(
        rejected_df.select(struct("doc_id", "digest").alias(key_col)).distinct()
    )
    join_condition = struct("doc_id", text_digest().alias("digest")) == col(key_col)
    return docs.join(broadcast_if_small(rejected_df), join_condition, "anti")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Rows with a null ID or no words are never treated as duplicates.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped.

    Rows without PII, including those with null text, are unchanged.
    """
    if "n_chars" not in docs.columns:
        return redact_pii(docs)
    original_col = unique_column_name(docs, "original")
    redacted_df = redact_pii(docs.withColumn(original_col, col("text")))
    new_length = length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col("text") != col(original_col), new_length).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into 1024-token sequences, one row per piece with its IDs. Null text counts as empty."""
    configure_arrow_batch_size(spark)
    return queries.build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data folder."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages and store one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session("corpus pipeline"), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
