"""Tests for each corpus pipeline stage. The injected texts and email address are synthetic."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from rowsieve.sources.workspace import materialize
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import make_df, records, collect_sorted_rows

CLEAN, TOXIC = range(100, 220), range(220, 260)
JUNK, NEAR_COPY, PRIVATE = 300, 301, 302


def make_documents_with_defects():
    rng = random.Random(25)
    rows = [(n, generate_text(rng, 120)) for n in CLEAN]
    rows += [
        (n, f"{generate_text(rng, 60)} you stupid idiot {generate_text(rng, 60)}")
        for n in TOXIC
    ]
    return [
        *rows,
        (JUNK, " ".join(rng.randbytes(5).hex() for _ in range(90))),
        (NEAR_COPY, f"{rows[0][1]} again"),
        (PRIVATE, f"{generate_text(rng, 120)} ann@example.com"),
        *make_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs = documents(spark, make_documents_with_defects()).withColumn(
        "n_chars", length("text").cast("long")
    )
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, str(data_dir)))
    return stage_outputs


def ids(docs):
    return {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}


def test_stages_before_packing_preserve_schema(outputs):
    *filtered_dfs, _ = outputs.values()
    assert all(docs.dtypes == outputs["input"].dtypes for docs in filtered_dfs)
    assert {*collect_sorted_rows(outputs["pii"], "score", "size", "_place")} == {
        ("mine",) * 3
    }


def test_filters_drop_targeted_documents_and_keep_clean_ones(outputs):
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == {*TOXIC}
    assert {JUNK, 1, 2, 3, 4} <= ids(outputs["toxicity"]) - ids(
        outputs["quality_rules"]
    )
    assert ids(outputs["quality_rules"]) - ids(outputs["jaccard_join"]) == {
        NEAR_COPY,
        6,
    }
    assert outputs["jaccard_join"].filter("doc_id = 5").count() == 1
    assert ids(outputs["packing"]) == ids(outputs["jaccard_join"]) >= {*CLEAN}


def test_redaction_only_changes_documents_with_pii(outputs):
    (redacted_row,) = records(outputs["pii"].exceptAll(outputs["jaccard_join"]))
    assert redacted_row["doc_id"] == PRIVATE and redacted_row["text"].endswith(
        " <EMAIL>"
    )
    assert redacted_row["n_chars"] == len(redacted_row["text"])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])
    assert records(spark.read.parquet(f"{tmp_path}/sequences")) == []
