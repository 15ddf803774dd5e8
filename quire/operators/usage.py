"""Usage reports for a deployed chain. All reports expect deduplicated requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    expr,
    lag,
    regexp_replace,
    trim,
    unix_micros,
)

from quire.functions.text import normalize_text
from quire.operators.clustering import Centroids, assign_lists
from quire.operators.search import VectorSearch
from quire.operators.skew import top_k_per_key
from quire.sources.storage import materialize

MICROS_PER_MINUTE = 60_000_000
_FOLDER_SQL = "coalesce(folder, 'unknown')"


def _slot_start_sql(time_col: str, minutes: int) -> str:
    """Build SQL for the start of ``time_col``'s UTC bucket in epoch microseconds, regardless of session time zone."""
    return f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {minutes * MICROS_PER_MINUTE}))"


_UTC_DAY_SQL = f"date_from_unix_date(int({_slot_start_sql('requested_at', 24 * 60)} DIV {24 * 60 * MICROS_PER_MINUTE}))"


def aggregate_hourly_traffic(requests: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Aggregate requests, errors, late log entries and tokens per UTC hour and folder. Also supports streaming."""
    hour = expr(
        f"timestamp_micros({_slot_start_sql('requested_at', 60)}) AS hour_start"
    )
    delay = expr("unix_micros(logged_at) - unix_micros(requested_at)")
    return requests.groupBy(hour, expr(f"{_FOLDER_SQL} AS folder")).agg(
        expr("count(*) AS n_requests"),
        expr("count_if(status_code = 429) AS n_throttled"),
        expr("count_if(status_code >= 500) AS n_failed"),
        count_if(delay > late_minutes * MICROS_PER_MINUTE).alias("n_late"),
        _sum_tokens(),
        expr("max(latency_ms) AS max_latency_ms"),
    )


def aggregate_partial_visits(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Pre-aggregate each known user's requests into ``gap_minutes`` buckets, which cannot span two visits.

    Even for very active users, this leaves at most one row per bucket for :func:`merge_visits` to sort.
    """
    bucket = expr(_slot_start_sql("requested_at", gap_minutes)).alias("_slot")
    grouped = requests.filter("user_id IS NOT NULL").groupBy("user_id", bucket)
    return grouped.agg(
        expr("min(requested_at) AS started_at"),
        expr("max(requested_at) AS ended_at"),
        expr("count(*) AS n_requests"),
        expr("count_if(status_code >= 400) AS n_errors"),
    ).drop("_slot")


def merge_visits(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize by merging each user's visits that overlap or are at most ``gap_minutes`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    previous_end = F.max(unix_micros("ended_at")).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        visits.withColumn(
            "_is_new",
            unix_micros("started_at") - previous_end > gap_minutes * MICROS_PER_MINUTE,
        )
        .withColumn("_visit", count_if("_is_new").over(user_window))
        .groupBy("user_id", "_visit")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(n_requests) AS n_requests"),
            expr("sum(n_errors) AS n_errors"),
        )
        .drop("_visit")
    )


def summarize_usage(requests: DataFrame) -> DataFrame:
    """Compute request counts, distinct users and latency quantiles per UTC day, per folder and overall in one pass.

    User counts (within about 2%) and quantiles (within 0.1% rank error) are estimated with fixed-size
    sketches that merge across tasks. Latency covers successful requests only.
    """
    levels_sql = f"stack(3, 'day', string({_UTC_DAY_SQL}), 'folder', {_FOLDER_SQL}, 'all', 'all') AS (level, label)"
    stacked = requests.selectExpr(
        levels_sql, "user_id", "if(status_code = 200, latency_ms, NULL) AS latency_ms"
    )
    summary = stacked.groupBy("level", "label").agg(
        expr("count(*) AS n_requests"),
        expr("hll_sketch_estimate(hll_sketch_agg(user_id, 15)) AS n_users"),
        expr("percentile_approx(latency_ms, array(0.5, 0.95, 0.99), 1000) AS _ms"),
    )
    return summary.selectExpr(
        "* EXCEPT (_ms)", "_ms[0] AS p50_ms", "_ms[1] AS p95_ms", "_ms[2] AS p99_ms"
    )


def rank_frequent_questions(
    questions: DataFrame, k: int = 10, min_requests: int = 2
) -> DataFrame:
    """Return the ``k`` most frequent questions per folder, normalizing case, character width and whitespace."""
    normalized = trim(regexp_replace(normalize_text("question"), "[ \t\r\n]+", " "))
    counts = (
        questions.withColumns({"folder": expr(_FOLDER_SQL), "question": normalized})
        .filter("question != ''")
        .groupBy("folder", "question")
        .agg(
            expr("count(*) AS n_requests"),
            expr("count(DISTINCT user_id) AS n_users"),
            _sum_tokens(),
        )
        .filter(col("n_requests") >= min_requests)
    )
    return top_k_per_key(counts, ["folder"], [desc("n_requests"), "question"], k)


def summarize_content_gaps(
    requests: DataFrame, chunks: DataFrame, dim: int, min_score: float = 0.6
) -> DataFrame:
    """Per folder, count requests for which no chunk in it reaches ``min_score``, and report the worst-scoring one."""
    requests = materialize(
        requests.filter("folder IS NOT NULL").select(
            "request_id", "folder", "embedding"
        )
    )
    top_hits = VectorSearch(dim, query_id=["request_id"], within="folder").exact(
        requests, chunks, k=1
    )
    is_gap = f"(score >= {float(min_score)}D) IS NOT TRUE"
    return (
        requests.join(top_hits, "request_id", "left")
        .groupBy("folder")
        .agg(
            expr("count(*) AS n_requests"),
            expr(f"count_if({is_gap}) AS n_gaps"),
            expr("avg(score) AS mean_best"),
            expr(
                f"min(if({is_gap}, struct(score, request_id), NULL)).request_id AS worst_request_id"
            ),
        )
    )


def mark_topic_examples(assignments: DataFrame) -> DataFrame:
    """Convert cluster assignments to topics, flagging the request nearest each centroid as the topic's example."""
    rounded = assignments.selectExpr(
        "request_id", "int(list_id) AS topic", "round(similarity, 6) AS similarity"
    )
    topics = materialize(rounded)
    examples = topics.groupBy("topic").agg(
        expr("min_by(request_id, struct(-similarity, request_id)) AS _example")
    )
    joined = topics.join(broadcast(examples), "topic")
    return joined.selectExpr(
        "request_id", "topic", "similarity", "request_id = _example AS is_example"
    )


def compute_question_drift(
    requests: DataFrame, chunks: DataFrame, centroids: Centroids
) -> DataFrame:
    """Compare each UTC week's request distribution over inverted lists with the corpus and the previous week.

    Drift is the Jensen-Shannon divergence in bits, from 0 to 1. Each distribution has one entry per list,
    and the final unpartitioned window contains only one row per week.
    """
    histogram_sql = "map_from_entries(collect_list(struct(list_id, count)))"

    def count_by_list(df: DataFrame, *keys: str) -> DataFrame:
        assigned = assign_lists(df.select(*keys, "embedding"), centroids)
        return assigned.filter("list_id IS NOT NULL").groupBy(*keys, "list_id").count()

    corpus_distribution = count_by_list(chunks).selectExpr(
        f"struct({histogram_sql} AS counts, sum(count) AS total)"
    )
    weekly_counts = count_by_list(
        requests.withColumn("week_start", expr(f"trunc({_UTC_DAY_SQL}, 'week')")),
        "week_start",
    )
    weekly_distributions = weekly_counts.groupBy("week_start").agg(
        expr(f"struct({histogram_sql} AS counts, sum(count) AS total) AS mix"),
        expr("min_by(list_id, struct(-count, list_id)) AS top_list_id"),
    )
    previous = lag("mix").over(Window.orderBy("week_start"))
    return weekly_distributions.withColumns(
        {"corpus": corpus_distribution.scalar(), "previous": previous}
    ).selectExpr(
        "week_start",
        "mix.total AS n_requests",
        "top_list_id",
        f"{_js_divergence_sql('mix', 'corpus')} AS vs_corpus",
        f"{_js_divergence_sql('mix', 'previous')} AS vs_previous",
    )


def _js_divergence_sql(left: str, right: str) -> str:
    probabilities_sql = f"""map_values(map_zip_with({left}.counts, {right}.counts,
        (list_id, a, b) -> struct(coalesce(a, 0) / {left}.total AS p, coalesce(b, 0) / {right}.total AS q)))"""
    kl_terms_sql = " + ".join(
        f"if(x.{side} = 0, 0, x.{side} * log2(2 * x.{side} / (x.p + x.q)))"
        for side in "pq"
    )
    return (
        f"aggregate({probabilities_sql}, 0D, (total, x) -> total + {kl_terms_sql}) / 2"
    )


def _sum_tokens() -> Column:
    return expr(
        "sum(coalesce(prompt_tokens, 0L) + coalesce(completion_tokens, 0L)) AS tokens"
    )
