"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions an identity group, so a naive classifier learns that the identity term itself is toxic.
To reduce this bias, each labelled sentence with an identity term is paired with copies that substitute other terms,
and the squared logit difference is added to the loss. Features that differ within a pair then get little weight,
so neutral mentions are not flagged.

The model is a logistic regression on "cue" features: words and stems that are at least twice as frequent in toxic
text as in non-toxic text. Their weights are non-negative, so benign words cannot offset abuse. Spark counts and
selects the features and encodes the examples; the weights are fitted on a bounded sample. Scoring uses the full
text and needs no shuffle.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    xxhash64,
    zeroifnull,
)

from marquee.kernels.arrays import array_lengths, elements, column_to_numpy
from marquee.llm.corpus import sanitize_text
from marquee.llm.kernels import cues
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import Scratch

log = logging.getLogger(__name__)

THRESHOLD = 0.5
# Training has converged once no weight changes by more than this.
TOLERANCE = 1e-5
MAX_STEPS = 20_000

# Terms on the same line are substituted for each other to generate counterfactuals.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh catholic atheist",
    "christians muslims jews hindus buddhists sikhs catholics atheists",
    "gay lesbian bisexual transgender queer straight heterosexual homosexual",
    "black white asian african european arab latino hispanic indian chinese mexican american",
    "asians africans europeans arabs latinos indians mexicans americans immigrants refugees",
    "man woman boy girl",
    "men women boys girls",
    "deaf blind disabled autistic elderly young",
    "christen muslime juden buddhisten frauen männer schwule lesben ausländer",
    "chrétiens musulmans juifs bouddhistes femmes hommes homosexuels lesbiennes immigrés",
    "cristianos musulmanes judíos budistas mujeres hombres homosexuales lesbianas inmigrantes",
)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the toxicity classifier.

    ``max_examples`` caps both the number of labelled documents and the number of counterfactual pairs. Each is
    encoded as a vector of at most ``max_cues`` + 1 features. ``swaps`` caps the counterfactuals per sentence, and
    ``pairing`` is a pair's loss weight relative to a labelled example. ``l1`` and ``l2`` are regularisation strengths.
    """

    max_examples: int = 30_000
    max_cues: int = 2_000
    swaps: int = 4
    pairing: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    identities: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with one weight per feature in ``cue_hashes``, one for text length, and a bias."""

    cue_hashes: Sequence[int]
    weights: Sequence[float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text is scored as an empty string."""
        feature_index = pd.Index(self.cue_hashes, np.int64)
        weights = np.array(self.weights)
        bias = self.bias

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return cues.predict_toxicity(texts, feature_index, weights, bias)

        return toxicity(sanitize_text(text))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1, using only their text as input.

    If more than ``max_examples`` ids are labelled, those with the lowest hashes are used, so the model does not
    depend on partitioning. Null ids and labels are ignored. Duplicate ids keep the text that sorts first. Duplicate
    texts count once, and are toxic if any of their labels is. If either class is missing, the model always predicts
    the smoothed toxic rate, which is 1/3 when there are no labels.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id")).limit(settings.max_examples)
    )
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    labelled = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.store(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
        if num_toxic in (0, num_examples):
            return ToxicityModel(
                [],
                [0.0],
                float(np.log((num_toxic + 1) / (num_examples - num_toxic + 2))),
            )
        features = _select_features(examples, settings.max_cues, scratch)
        cue_hashes = features["feature"].to_pylist()
        # Materialize the pairs: generating and encoding them in one stage would need two Python workers per task.
        pairs = scratch.store(_counterfactual_pairs(examples, settings))
        encoded = _encode_examples(
            examples, pairs, pd.Index(cue_hashes, np.int64), settings
        )
    weights, bias = _fit_logistic_regression(
        encoded, np.append(column_to_numpy(features, "log_ratio"), 1.0), settings
    )
    return ToxicityModel(cue_hashes, weights.tolist(), bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``threshold``, with all columns. Rows are scored independently."""
    return docs.filter(model.score("text") < threshold)


def _select_features(
    examples: DataFrame, max_features: int, scratch: Scratch
) -> pa.Table:
    """Select the features most associated with toxic text by G-test, with the ``log_ratio`` of their class rates."""
    partial_counts = examples.mapInArrow(
        cues.count_features, "feature bigint, toxic boolean, texts bigint"
    )
    class_sums = [
        expr("sum(if(toxic, texts, 0)) AS toxic"),
        expr("sum(if(toxic, 0, texts)) AS clean"),
    ]
    counts = scratch.store(partial_counts.groupBy("feature").agg(*class_sums))
    toxic_prior = counts.selectExpr(
        "coalesce((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5D)"
    ).first()[0]
    toxic, clean = col("toxic"), col("clean")
    ratio = (toxic / toxic_prior + 1) / (clean / (1 - toxic_prior) + 1)
    g_score = sum(
        observed * F.log(greatest(observed, lit(1)) / (prior * (toxic + clean)))
        for observed, prior in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    )
    top_features = (
        counts.filter((toxic >= 2) & (ratio >= 2))
        .orderBy(g_score.desc(), "feature")
        .limit(max_features)
    )
    return top_features.select("feature", F.log(ratio).alias("log_ratio")).toArrow()


def _counterfactual_pairs(examples: DataFrame, settings: TrainingSettings) -> DataFrame:
    identities = [line.split() for line in settings.identities]
    generate_pairs = partial(
        cues.counterfactuals, identities=identities, swaps=settings.swaps
    )
    return examples.select("text").mapInArrow(
        generate_pairs, "sentence string, swapped string"
    )


def _encode_examples(
    examples: DataFrame,
    pairs: DataFrame,
    feature_index: pd.Index,
    settings: TrainingSettings,
) -> pa.Table:
    """Collect sparse vectors of the examples and pair differences in deterministic order. Pairs have a null label."""

    @arrow_udf("columns array<int>, values array<double>")
    def vectorize(texts: pa.Array) -> pa.Array:
        return cues.vectors(texts, feature_index)

    text_cols = pairs.columns
    pairs = pairs.select(
        xxhash64(*text_cols).alias("draw"),
        *(vectorize(name).alias(name) for name in text_cols),
    )
    feature_maps = [
        map_from_arrays(f"{name}.columns", f"{name}.values") for name in text_cols
    ]
    diff = map_zip_with(
        *feature_maps,
        lambda _, original, swapped: zeroifnull(original) - zeroifnull(swapped),
    )
    diffs = pairs.select(
        "draw", map_filter(diff, lambda _, value: value != 0).alias("change")
    )
    diffs = diffs.orderBy("draw").limit(settings.max_examples)
    diff_vectors = diffs.select(
        "draw",
        map_keys("change").alias("columns"),
        map_values("change").alias("values"),
    )
    example_vectors = examples.select(
        xxhash64("text").alias("draw"), "toxic", vectorize("text").alias("vector")
    )
    encoded = union_by_name(
        example_vectors.select("draw", "toxic", "vector.*"), diff_vectors
    )
    return encoded.toArrow().sort_by("draw")


def _fit_logistic_regression(
    encoded: pa.Table, scales: np.ndarray, settings: TrainingSettings
) -> tuple[np.ndarray, float]:
    """Minimise the logistic loss plus the pairing penalty using accelerated projected gradient descent.

    Features are first multiplied by their ``scales``, so strongly predictive features are regularised less.
    """
    is_example = np.asarray(encoded["toxic"].is_valid())
    labels = np.asarray(encoded["toxic"].fill_null(False))
    rows = np.repeat(np.arange(len(encoded)), array_lengths(encoded, "columns"))
    columns = elements(encoded, "columns")
    # The last two weights are for the text length and the bias.
    example_rows = np.flatnonzero(is_example)
    num_weights = len(scales) + 1
    design = cues.Sparse(
        np.append(rows, example_rows),
        np.append(columns, np.full(len(example_rows), num_weights - 1)),
        np.append(
            elements(encoded, "values") * scales[columns], np.ones(len(example_rows))
        ),
        (len(encoded), num_weights),
    )
    is_cue = np.arange(num_weights) < num_weights - 2
    ridge = settings.l2 * (np.arange(num_weights) < num_weights - 1)
    abs_design = design._replace(values=np.abs(design.values))
    curvature = abs_design.transposed() @ (
        np.where(is_example, 0.25, settings.pairing)
        * (abs_design @ np.ones(num_weights))
    )
    curvature += ridge + TOLERANCE

    weights = np.zeros(num_weights)
    lookahead = np.zeros(num_weights)
    momentum_steps = 0
    for _ in range(MAX_STEPS):
        logits = design @ lookahead
        errors = np.where(
            is_example, cues.sigmoid(logits) - labels, settings.pairing * logits
        )
        new_weights = (
            lookahead
            - (design.transposed() @ errors + ridge * lookahead + settings.l1 * is_cue)
            / curvature
        )
        new_weights[is_cue & (new_weights < 0)] = 0
        delta = new_weights - weights
        weights = new_weights
        if np.abs(weights - lookahead).max() < TOLERANCE:
            break
        momentum_steps = (
            0 if (curvature * (lookahead - weights)) @ delta > 0 else momentum_steps + 1
        )
        lookahead = weights + momentum_steps / (momentum_steps + 3) * delta
    else:
        log.warning("The toxicity model has not settled after %d steps", MAX_STEPS)
    return weights[:-1] * scales, float(weights[-1])
