"""Inter-annotator agreement metrics for relevance judgments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from quire.operators.retrieval_metrics import PAIR_KEY
from quire.operators.skew import latest_per_key, skew_join
from quire.sources.storage import materialize


def assessor_agreement(judgments: DataFrame) -> DataFrame:
    """Compare each assessor's latest labels with those of all other assessors for the same question and chunk.

    ``agreement`` is the fraction of matching grades, ``bias`` is the mean grade difference (own minus other), and
    ``kappa`` is quadratic weighted kappa (Cohen, 1968). All use per-grade counts to avoid a pairwise self-join.
    """
    graded = judgments.dropna(subset=["assessor", "grade"])
    latest = latest_per_key(
        graded, [*PAIR_KEY, "assessor"], ["judged_at", "judgment_id"]
    )
    labels = materialize(
        latest.selectExpr(*PAIR_KEY, "assessor", "cast(grade AS decimal(38, 0)) AS own")
    )
    grade_counts = labels.groupBy(*PAIR_KEY, col("own").alias("other")).agg(
        count("*").alias("votes")
    )
    comparisons = skew_join(labels, grade_counts, PAIR_KEY).withColumn(
        "n", expr("votes - int(own = other)")
    )
    sums = comparisons.groupBy("assessor").agg(
        expr("count_if(own = other) AS n_labels"),
        expr("sum(n) AS n_comparisons"),
        expr("sum(if(own = other, n, 0)) AS equal"),
        expr("sum(n * (own - other)) AS excess"),
        expr("sum(n) * sum(n * (own - other) * (own - other)) AS observed"),
        expr(
            "sum(n) * sum(n * (own * own + other * other)) - 2 * sum(n * own) * sum(n * other) AS by_chance"
        ),
    )
    return sums.selectExpr(
        "assessor",
        "n_labels",
        "n_comparisons",
        "round(try_divide(equal, n_comparisons), 9) AS agreement",
        "round(try_divide(double(excess), n_comparisons), 9) AS bias",
        "round(1 - try_divide(double(observed), double(by_chance)), 9) AS kappa",
    )
