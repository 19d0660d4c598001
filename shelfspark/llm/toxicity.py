"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from shelfspark.frames import scratch_table, create_literal_df
from shelfspark.functions.keys import uniform_hash
from shelfspark.llm.arrays import to_list_array
from shelfspark.llm.batches import apply_batched_udf, sanitize_text
from shelfspark.llm.rows import unique_column_name
from shelfspark.llm.toxicity_features import (
    FEATURE_NAMES,
    STRENGTH_THRESHOLDS,
    Lexicon,
    distinct_terms,
)
from shelfspark.session import broadcast_value

# Lexicon variant n is fitted with fold n held out. The last variant uses all folds.
_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
# Term strength uses a lower bound on the term's toxic rate, this many standard errors below the observed rate.
_WILSON_Z = 2.0
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Model returned by ``fit_toxicity``. Only ``toxic_share`` is set unless the training data has both classes."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    lexicon_size: int = 20_000,
    trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (doc_id, toxic), hash-sampled to at most ``max_examples``.

    The lexicon is fitted on the same examples, so features are computed out of fold to avoid target leakage.
    The trees are trained on four folds and calibrated on the fifth. Null labels are ignored. Duplicate texts are merged
    into one example, which is toxic if any of them is.
    """
    examples = scratch_table(_sample_examples(documents, labels, max_examples))
    counts = {
        tuple(row[:2]): row[2]
        for row in examples.groupBy("fold", "label").count().collect()
    }
    total = sum(counts.values())
    toxic_share = sum(count for (_, label), count in counts.items() if label) / max(
        total, 1
    )
    if len({label for fold, label in counts if fold != _CALIBRATION_FOLD}) < 2:
        return ToxicityModel(toxic_share)

    lexicon = _fit_lexicon(examples, toxic_share, lexicon_size)
    features = _extract_features(examples, lexicon, col("fold")).alias("features")
    # Split thresholds are sampled, so reproducible training needs a fixed partitioning and row order.
    features_df = scratch_table(
        examples.select("fold", "label", xxhash64("text").alias("key"), features)
    )
    train_df = features_df.filter(col("fold") != _CALIBRATION_FOLD)
    train_df = train_df.repartitionById(
        total // _EXAMPLES_PER_TASK + 1, F.hash("key")
    ).sortWithinPartitions("key")
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=5, seed=0
    ).fit(train_df)

    holdout_df = _with_raw_probability(
        features_df.filter(col("fold") == _CALIBRATION_FOLD), gbt_model, "features"
    )
    # Anchor points at 0 and 1 keep the calibration curve increasing when the fold is very small.
    anchors_df = create_literal_df(
        documents.sparkSession, [(0.0, 0), (1.0, 1)], "features double, label int"
    )
    calibration = IsotonicRegression().fit(
        holdout_df.select("features", "label").union(anchors_df)
    )
    return ToxicityModel(toxic_share, lexicon, gbt_model, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability of toxicity based only on the text. Null text is treated as empty."""
    if model.trees is None:
        return documents.withColumn("score", lit(model.toxic_share))
    features_col = unique_column_name(documents)
    score_col = unique_column_name(documents, "_score")
    features_df = documents.withColumn(
        features_col, _extract_features(documents, model.lexicon, lit(_NUM_FOLDS))
    )
    calibration = (
        model.calibration.copy()
        .setFeaturesCol(features_col)
        .setPredictionCol(score_col)
    )
    scored_df = calibration.transform(
        _with_raw_probability(features_df, model.trees, features_col)
    )
    return scored_df.withColumn("score", col(score_col)).drop(features_col, score_col)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("label")
    ).dropna()
    sample_key = uniform_hash("toxicity", 0, "doc_id")
    candidates = valid_labels.filter(
        sample_key < 2 * max_examples / max(valid_labels.count(), 1)
    )
    sample = broadcast(candidates.orderBy(sample_key, "label").limit(max_examples))
    texts = documents.select("doc_id", sanitize_text().alias("text")).join(
        sample, "doc_id"
    )
    examples = texts.groupBy("text").agg(F.max("label").alias("label"))
    return examples.withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))


def _fit_lexicon(examples: DataFrame, toxic_share: float, size: int) -> Lexicon:
    """Build a lexicon of the ``size`` words and stems most strongly associated with toxic texts."""
    terms = examples.withColumn(
        "terms", apply_batched_udf(examples, distinct_terms, "array<long>", col("text"))
    )
    train_labels = (
        when(col("fold") != variant, col("label")) for variant in range(_NUM_FOLDS + 1)
    )
    strengths = array(
        *(
            _term_strength(F.sum(label), F.count(label), toxic_share)
            for label in train_labels
        )
    )
    scored_terms = (
        terms.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(strengths.alias("strengths"))
    )
    max_strength = array_max("strengths")
    top_terms = (
        scored_terms.filter(max_strength > 0)
        .orderBy(max_strength.desc(), "term")
        .limit(size)
        .toArrow()
    )
    strengths_by_term = (
        top_terms["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    return Lexicon(top_terms["term"].to_numpy(), strengths_by_term.T)


def _term_strength(
    toxic_count: Column, text_count: Column, toxic_share: float
) -> Column:
    """Rescale the Wilson lower bound of a term's toxic rate from [base rate, 1] to [0, 1]. Weak terms get 0."""
    margin = _WILSON_Z * sqrt(
        try_divide(toxic_count * (text_count - toxic_count), text_count)
        + _WILSON_Z**2 / 4
    )
    lower_bound = (toxic_count + _WILSON_Z**2 / 2 - margin) / (
        text_count + _WILSON_Z**2
    )
    strength = (lower_bound - toxic_share) / (1 - toxic_share)
    return when(strength >= STRENGTH_THRESHOLDS[0], strength).otherwise(0.0)


def _extract_features(df: DataFrame, lexicon: Lexicon, variant: Column) -> Column:
    broadcast_lexicon = broadcast_value(df.sparkSession, lexicon)

    def featurize_batch(texts: pa.Array, variants: pa.Array) -> pa.Array:
        features = broadcast_lexicon.value.features(texts, variants.to_numpy())
        return to_list_array(
            features.ravel(), np.arange(len(texts) + 1) * len(FEATURE_NAMES)
        )

    return array_to_vector(
        apply_batched_udf(
            df, featurize_batch, "array<double>", sanitize_text(), variant
        )
    )


def _with_raw_probability(
    df: DataFrame, trees: GBTClassificationModel, features_col: str
) -> DataFrame:
    """Replace the features in ``features_col`` with the model's uncalibrated probability of toxicity."""
    probability_col = unique_column_name(df, "_chances")
    trees = (
        trees.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(probability_col)
        .setRawPredictionCol("")
        .setPredictionCol("")
    )
    return (
        trees.transform(df)
        .withColumn(features_col, vector_to_array(col(probability_col))[1])
        .drop(probability_col)
    )
