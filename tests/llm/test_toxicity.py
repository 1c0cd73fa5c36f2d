"""Test toxicity features against hand-computed values and the model against held-out labels.

The abusive text is synthetic test data.
"""

import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from rowsieve.llm import queries
from rowsieve.llm.toxic_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    extract_distinct_terms,
)
from rowsieve.llm.toxicity import TrainingConfig, train_toxicity
from rowsieve.sources.tables import read_table
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import make_df, records, collect_sorted_rows

SYNTHETIC_TOXIC_WORDS = ["zorgle", "blixt", "quaxy", "snurf"]
FAST_TRAINING_CONFIG = TrainingConfig(trees=5)


def features(*texts):
    lexicon = Lexicon(pa.array(["zorgle"]), np.array([[0.9]]))
    matrix = extract_dense_features(pa.array(texts), lexicon, np.zeros(len(texts), int))
    return [dict(zip(FEATURES, row)) for row in matrix.tolist()]


def example(doc_id):
    rng = random.Random(doc_id)
    toxic_words = rng.choices(SYNTHETIC_TOXIC_WORDS, k=3) if doc_id % 4 == 0 else []
    return " ".join(
        [generate_text(rng, 40), *toxic_words, generate_text(rng, rng.randint(1, 80))]
    )


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [*((n, example(n)) for n in range(100, 400)), *make_edge_case_documents()],
    )
    edge_case_labels = [(None, 1), (1, 0), (2, None), (3, 7), (5, 0), (5, 0), (9999, 1)]
    labels_df = make_labels_df(
        spark, [*((n, int(n % 4 == 0)) for n in range(100, 400)), *edge_case_labels]
    )
    return train_toxicity(docs, labels_df, FAST_TRAINING_CONFIG)


def test_features_match_hand_computed_values():
    aggressive, plain, empty = features(
        "YOU are an 1d1ot, st.u.p.i.d Zorgle!! l0ser", "idiot", ""
    )
    assert aggressive["hit_count"] == aggressive["hit_burst"] == 4
    assert (
        aggressive["insult_density"]
        == pytest.approx(3 / 7)
        == aggressive["weight_density"]
    )
    assert (aggressive["obfuscated_hits"], aggressive["obfuscation_rate"]) == (3, 3 / 7)
    assert (aggressive["addressed_hits"], aggressive["second_person_proximity"]) == (
        2,
        1 / 4,
    )
    assert (aggressive["capital_rate"], aggressive["exclamation_rate"]) == (
        4 / 43,
        2 / 43,
    )
    assert (plain["hit_density"], plain["second_person_proximity"]) == (1, 0)
    assert not any(empty.values())


def test_terms_are_normalised_and_deduplicated():
    terms, empty_terms = extract_distinct_terms(
        pa.array(["Zorgles, zorgles zorgled", ""])
    ).to_pylist()
    assert (sorted(terms), empty_terms) == (["zorgled", "zorgles"], [])


def test_learns_unknown_toxic_words_from_labels(spark, model):
    scored_df = model.score(
        documents(spark, [(n, example(n)) for n in range(1000, 1200)])
    )
    assert all(
        (score >= 0.5) == (n % 4 == 0)
        for n, score in collect_sorted_rows(scored_df, "doc_id", "score")
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_scores_every_row_using_only_its_text(spark, model, rows):
    docs = documents(spark, rows)
    scored_df = model.score(docs)
    assert scored_df.columns == docs.columns
    actual = collect_sorted_rows(scored_df, "text", "score")
    assert len(actual) == len(rows) and all(0 <= score < 0.5 for _, score in actual)
    assert len({(text or "", score) for text, score in actual}) == len(
        {text or "" for _, text in rows}
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(5, 0)], 0.0), ([(5, 1), (7, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, make_edge_case_documents())
    scored_df = train_toxicity(docs, make_labels_df(spark, labels)).score(docs)
    assert {*collect_sorted_rows(scored_df, "score")} == {(score,)}


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium, tmp_path
):
    labels_df = read_table(spark, medium, "labels")
    scored_df = queries.toxicity_scores(spark, medium)
    held_out_rows = records(scored_df.filter("held_out").join(labels_df, "doc_id"))
    assert (
        statistics.mean(row["predicted"] == row["toxic"] for row in held_out_rows)
        >= 0.93
    )

    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_documents(spark, medium).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
