"""Score texts for toxicity with gradient-boosted trees and isotonic calibration.

1. Learn a lexicon by counting the toxic and non-toxic texts that contain each word.
2. Extract dense features from each text (``toxic_features.py``). Training texts use an out-of-fold
   lexicon, since target leakage would otherwise make the trees rely far too heavily on it.
3. Train the trees on all folds but one, and calibrate their probabilities on the holdout fold.

Scores depend only on the text. Scoring is one pass over the corpus, without a shuffle.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode_outer,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from rowsieve.functions.columns import unique_column_name
from rowsieve.llm.arrays import list_array, share, text_slices
from rowsieve.llm.expressions import sanitize_text
from rowsieve.llm.toxic_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    extract_distinct_terms,
)
from rowsieve.sources.workspace import Scratch

log = logging.getLogger(__name__)

THRESHOLD = 0.5
NUM_FOLDS = 5
# Priors: the odds that a word is abusive, and the non-toxic rate of texts containing such a word,
# relative to the overall non-toxic rate.
ABUSIVE_PRIOR_ODDS = 1e-3
P_CLEAN_GIVEN_ABUSIVE = 0.1
MIN_WEIGHT = 0.01
TRAINING_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training the toxicity model.

    ``max_rows`` caps the training sample, keeping the labelled rows with the lowest id hashes.
    ``max_terms`` caps the lexicon, keeping the terms that occur in the largest number of toxic texts.
    """

    max_rows: int = 100_000
    max_terms: int = 50_000
    trees: int = 20
    depth: int = 3
    step: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier.

    If either class is missing in training, there are no trees and every text scores ``base_rate``.
    """

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs_df: DataFrame, into: str = "score") -> DataFrame:
        """Add a toxicity score in [0, 1] as column ``into``, replacing any column of that name.

        Null texts are scored as empty strings, and identical texts get the same score.
        """
        if self.trees is None:
            return docs_df.withColumn(into, lit(self.base_rate))
        features_col, margin_col, probability_col = (
            unique_column_name(docs_df, n) for n in ("features", "margin", "chance")
        )
        vector = array_to_vector(
            _build_feature_column(docs_df.sparkSession, self.lexicon, lit(NUM_FOLDS))
        )
        raw_scores_df = _with_raw_score(
            docs_df.withColumn(features_col, vector),
            self.trees,
            features_col,
            margin_col,
        )
        calibrator = (
            self.calibration.copy()
            .setFeaturesCol(margin_col)
            .setPredictionCol(probability_col)
        )
        scored_df = calibrator.transform(raw_scores_df).withColumn(
            into, col(probability_col)
        )
        return scored_df.drop(features_col, margin_col, probability_col)


def train_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled in ``labels_df`` (``doc_id``, ``toxic`` as 0 or 1).

    Null ids and invalid labels are ignored. Texts are deduplicated and count as toxic if any
    duplicate is labelled toxic.
    """
    spark = docs_df.sparkSession
    with Scratch(spark, "toxicity") as scratch:
        examples_df = scratch.materialize(
            _build_training_examples(docs_df, labels_df, config.max_rows)
        )
        counts = examples_df.groupBy("fold", "label").count().collect()
        num_examples = sum(n for *_, n in counts)
        base_rate = sum(label * n for _, label, n in counts) / max(num_examples, 1)
        if len({label for fold, label, _ in counts if fold != 0}) < 2:
            log.warning("too few labelled texts; every text will score %.3f", base_rate)
            return ToxicityModel(base_rate)

        lexicon = _learn_lexicon(examples_df, base_rate, config.max_terms)
        features = _build_feature_column(spark, lexicon, col("fold")).alias("features")
        features_df = scratch.materialize(
            examples_df.select("key", "fold", "label", features)
        )
        # Split thresholds are sampled, so fix the partitioning and row order for reproducibility.
        num_tasks = math.ceil(num_examples / TRAINING_ROWS_PER_TASK)
        dataset_df = (
            features_df.repartition(num_tasks, "key")
            .sortWithinPartitions("key")
            .coalesce(num_tasks)
        )
        dataset_df = dataset_df.withColumn("features", array_to_vector("features"))
        gbt_model = GBTClassifier(
            maxIter=config.trees,
            maxDepth=config.depth,
            stepSize=config.step,
            maxBins=128,
            minInstancesPerNode=5,
            seed=0,
        ).fit(dataset_df.filter("fold <> 0"))
        holdout_df = _with_raw_score(
            dataset_df.filter("fold = 0"), gbt_model, "features", "margin"
        )
        return ToxicityModel(base_rate, lexicon, gbt_model, _calibrate(holdout_df))


def _build_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    numeric_labels_df = labels_df.select(
        "doc_id", col("toxic").cast("double").alias("label")
    )
    valid_df = numeric_labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    doc_labels_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    # Downsample first, since orderBy + limit merges the top rows of every partition in one task.
    id_hash = xxhash64("doc_id")
    fraction = 2 * max_rows / max(doc_labels_df.count(), 1)
    sample_df = (
        doc_labels_df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    deduplicated_df = texts_df.groupBy("text").agg(F.max("label").alias("label"))
    text_hash = xxhash64("text")
    return deduplicated_df.withColumns(
        {"key": text_hash, "fold": pmod(text_hash, lit(NUM_FOLDS))}
    )


def _learn_lexicon(examples_df: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Learn term weights. Version ``f`` excludes fold ``f``, and the last version uses all folds.

    A weight is the posterior probability that a term is abusive rather than neutral, times the
    toxic fraction of the texts containing it. This discounts rare terms: among a million words,
    many occur in just two texts, both toxic, by chance.
    """

    @arrow_udf("array<string>")
    def extract_terms(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_distinct_terms(batch[rows]) for rows in text_slices(batch)]
        )

    def compute_weight(excluded_fold: int) -> Column:
        is_included = col("fold") != excluded_fold
        num_toxic = count_if(is_included & (col("label") == 1))
        num_texts = count_if(is_included)
        clean_rate = P_CLEAN_GIVEN_ABUSIVE * (1 - base_rate)
        toxic_log_ratio = num_toxic * math.log((1 - clean_rate) / base_rate)
        clean_log_ratio = (num_texts - num_toxic) * math.log(P_CLEAN_GIVEN_ABUSIVE)
        log_odds = math.log(ABUSIVE_PRIOR_ODDS) + toxic_log_ratio + clean_log_ratio
        return num_toxic / (num_texts + 1) / (1 + exp(-log_odds))

    terms_df = examples_df.select(
        "fold", "label", explode_outer(extract_terms("text")).alias("term")
    )
    weights_df = terms_df.groupBy("term").agg(
        array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights"),
        F.sum("label").alias("toxic"),
    )
    candidates_df = weights_df.filter(
        isnotnull("term") & (array_max("weights") >= MIN_WEIGHT)
    )
    top_terms = candidates_df.orderBy(desc("toxic"), "term").limit(max_terms).toArrow()
    weights = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return Lexicon(top_terms["term"].combine_chunks(), weights)


def _build_feature_column(
    spark: SparkSession, lexicon: Lexicon, version: Column
) -> Column:
    lexicon_bc = share(spark, lexicon)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, versions: pa.Array) -> pa.Array:
        batches = [
            extract_dense_features(
                texts[rows], lexicon_bc.value, versions[rows].to_numpy()
            )
            for rows in text_slices(texts)
        ]
        return list_array(
            np.concatenate(batches).ravel(), len(FEATURES) * np.arange(len(texts) + 1)
        )

    # Mark the UDF nondeterministic so it isn't inlined into a later score filter and run twice.
    return extract_features.asNondeterministic()(sanitize_text(), version)


def _with_raw_score(
    df: DataFrame, gbt_model: GBTClassificationModel, features_col: str, into: str
) -> DataFrame:
    """Add the model's uncalibrated score in [0, 1] as column ``into``."""
    model = gbt_model.copy().setFeaturesCol(features_col).setProbabilityCol(into)
    scored_df = model.setRawPredictionCol("").setPredictionCol("").transform(df)
    return scored_df.withColumn(into, vector_to_array(into)[1])


def _calibrate(holdout_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic calibration curve on the holdout set.

    Endpoints at (0, 0) and (1, 1) keep the curve defined however small the holdout set is.
    """
    endpoints_df = holdout_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", "double(id)"
    )
    points_df = holdout_df.select("margin", "label").union(endpoints_df)
    return IsotonicRegression(featuresCol="margin").fit(points_df)
