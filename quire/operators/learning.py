"""Models trained on human relevance labels: a reranker and retrieval score calibration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    IsotonicRegression,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, greatest, least, lit, when

from quire.functions.text import trigram_overlap
from quire.functions.vectors import cosine, is_valid_vector
from quire.operators.contexts import SEARCH_KEY
from quire.operators.retrieval_metrics import PAIR_KEY, get_max_grades
from quire.operators.skew import join_item_columns, skew_join, top_k_per_key
from quire.sources.storage import materialize

# Probabilities are clipped to [_EPSILON, 1 - _EPSILON] so they are never exactly 0 or 1.
_EPSILON = 1e-6
_FEATURES = (
    "coalesce(cosine, 0)",
    "coalesce(cosine * abs(cosine), 0)",
    "double(cosine IS NULL)",
    "overlap",
    "sqrt(overlap)",
    "double(same_lang IS TRUE)",
    "double(same_lang IS FALSE)",
    "log1p(n_chars)",
)


def build_labelled_pairs(judgments: DataFrame) -> DataFrame:
    """Return each graded question-chunk pair with a binary ``label``: 1 if any grade is at least 1, else 0."""
    return get_max_grades(judgments).selectExpr(*PAIR_KEY, "int(grade >= 1) AS label")


def with_pair_features(
    pairs: DataFrame, questions: DataFrame, chunks: DataFrame, dim: int
) -> DataFrame:
    """Add ``features`` to pairs whose question and chunk exist. Null or invalid inputs are encoded, not dropped."""
    question_inputs = questions.selectExpr(
        "question_id", "question", "lang AS asked_lang", "embedding AS asked"
    )
    pairs_with_chunks = join_item_columns(
        pairs, chunks.select("chunk_id", "lang", "embedding", "content"), ["chunk_id"]
    )
    raw_features = (
        skew_join(pairs_with_chunks, question_inputs, ["question_id"], like=pairs)
        .withColumn("shared", trigram_overlap("question", "content"))
        .select(
            *pairs.columns,
            when(
                is_valid_vector("asked", dim) & is_valid_vector("embedding", dim),
                cosine("asked", "embedding"),
            ).alias("cosine"),
            expr("shared.n_held / greatest(shared.n_grams, 1) AS overlap"),
            expr("asked_lang = lang AS same_lang"),
            expr("coalesce(length(content), 0) AS n_chars"),
        )
    )
    return raw_features.select(
        *pairs.columns, expr(f"array({', '.join(_FEATURES)}) AS features")
    )


@dataclass(frozen=True)
class Reranker:
    """Logistic regression model of question-chunk relevance, using features from :func:`with_pair_features`."""

    model: GeneralizedLinearRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame) -> Reranker:
        """Fit the model on the ``features`` and ``label`` columns.

        One all-zero example per label is added as a weak prior, which also allows fitting when the
        training set is empty or has no variation.
        """
        labels = examples.sparkSession.range(2, numPartitions=1)
        prior = labels.selectExpr("int(id)", f"array_repeat(0D, {len(_FEATURES)})")
        training_data = (
            examples.select("label", "features")
            .union(prior)
            .withColumn("features", array_to_vector("features"))
        )
        # With so few features, iteratively reweighted least squares needs a tenth as many passes as L-BFGS.
        regression = GeneralizedLinearRegression(
            family="binomial", link="logit", regParam=0.01, tol=1e-3
        )
        return cls(regression.fit(training_data))

    @classmethod
    def load(cls, path: str) -> Reranker:
        return cls(GeneralizedLinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.model.save(path)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``probability`` that the pair is relevant, strictly between 0 and 1."""
        scored = self.model.transform(
            pairs.withColumn("features", array_to_vector("features"))
        )
        probability = least(greatest("prediction", lit(_EPSILON)), lit(1 - _EPSILON))
        return scored.select(
            *pairs.drop("features").columns, probability.alias("probability")
        )

    def rerank(self, hits: DataFrame, k: int = 5) -> DataFrame:
        """Score hits from their ``features`` and return the top ``k`` per question with a new ``rank``."""
        return top_k_per_key(
            self.score(hits), ["question_id"], [desc("probability"), "chunk_id"], k
        )


def held_out_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute log loss and ROC AUC on the ``held_out`` pairs, plus the log loss of a base-rate baseline."""
    base_rate = (
        scored.filter("NOT held_out")
        .selectExpr("(count_if(label = 1) + 1) / (count(*) + 2)")
        .scalar()
    )
    held_out = scored.filter("held_out").withColumn("base_rate", base_rate)
    metrics = held_out.selectExpr(
        "count(*) AS n_pairs",
        "count_if(label = 1) AS n_relevant",
        "-avg(ln(if(label = 1, probability, 1 - probability))) AS log_loss",
        "-avg(ln(if(label = 1, base_rate, 1 - base_rate))) AS baseline_log_loss",
    ).first()
    has_both_classes = 0 < metrics.n_relevant < metrics.n_pairs
    roc_auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(held_out)
        if has_both_classes
        else None
    )
    return {**metrics.asDict(), "roc_auc": roc_auc}


def calibrate_scores(run_hits: DataFrame, judgments: DataFrame) -> DataFrame:
    """Map each distinct score of the judged hits to a relevance ``probability`` using isotonic regression.

    Each task pools its own score range, so only the curve's breakpoints are collected to the driver.
    """
    hits = (
        run_hits.filter("abs(score) < double('Infinity')")
        .select(*SEARCH_KEY, "hit_rank", "chunk_id", "score")
        .distinct()
    )
    counts = materialize(
        hits.join(build_labelled_pairs(judgments), PAIR_KEY)
        .groupBy("score")
        .agg(
            expr("count(*) AS n_hits"),
            expr("sum(label) AS n_relevant"),
            expr("avg(label) AS share"),
        )
    )
    if counts.isEmpty():
        return counts.withColumnRenamed("share", "probability")
    model = IsotonicRegression(
        featuresCol="score", labelCol="share", weightCol="n_hits"
    ).fit(counts)
    return (
        model.transform(counts)
        .withColumnRenamed("prediction", "probability")
        .drop("share")
    )
