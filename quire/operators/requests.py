"""JSON payload parsing and conversation history for requests sent to a deployed chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr

from quire.operators.skew import has_hot_key, get_hot_key_threshold, with_row_number

DEFAULT_TOP_K = 5
MAX_TOP_K = 100
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each ``payload`` into ``question``, ``top_k`` and ``n_history``, or set ``error`` if it is invalid.

    The error is ``bad_json`` unless the payload is exactly one JSON object, and ``no_query`` unless
    its ``query`` is a non-empty string. Optional keys of the wrong type fall back to their defaults.
    For duplicate keys, the last value is used.
    """
    # Spark reads any JSON value as a string, losing its type. Prefix every JSON string, including keys,
    # with an underscore so that strings can still be distinguished from other types.
    prefixed_expr = (
        r"""regexp_replace(payload, r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"_$1')"""
    )
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the
    # payload in an array and check that the next element is a sentinel holding the payload's hash.
    wrapped_expr = (
        """concat('[', payload, ',{"end of body":"', xxhash64(payload), '"}]')"""
    )
    sentinel_expr = f"get(from_json({wrapped_expr}, 'array<struct<`end of body`: string>>', {_STRICT_JSON_OPTIONS}), 1).`end of body`"
    is_object_expr = (
        rf"{sentinel_expr} = string(xxhash64(payload)) AND payload RLIKE r'^\s*\{{'"
    )
    body_expr = f"if({is_object_expr}, from_json({prefixed_expr}, '_query string, _top_k string, _history string', {_STRICT_JSON_OPTIONS}), NULL)"
    fields_expr = """if(_body IS NULL, NULL, struct(
        if(startswith(_body._query, '_'), nullif(substring(_body._query, 2), ''), NULL) AS query,
        try_cast(_body._top_k AS bigint) AS top_k,
        if(startswith(_body._history, '['), json_array_length(_body._history), NULL) AS n_history))"""
    top_k_expr = f"int(if(_fields.top_k BETWEEN 1 AND {MAX_TOP_K}, _fields.top_k, {DEFAULT_TOP_K}))"
    # Exploding a single-element array prevents pushed-down filters from re-evaluating the expression.
    return (
        requests.selectExpr("*", f"explode(array({body_expr})) AS _body")
        .selectExpr("* EXCEPT (_body)", f"explode(array({fields_expr})) AS _fields")
        .selectExpr(
            "* EXCEPT (_fields)",
            "_fields.query AS question",
            f"if(_fields.query IS NULL, NULL, {top_k_expr}) AS top_k",
            "if(_fields.query IS NULL, NULL, coalesce(_fields.n_history, 0)) AS n_history",
            "CASE WHEN _fields IS NULL THEN 'bad_json' WHEN _fields.query IS NULL THEN 'no_query' END AS error",
        )
    )


def get_valid_questions(requests: DataFrame) -> DataFrame:
    """Parse the requests and return those with a valid question."""
    return (
        parse_requests(requests).filter("question IS NOT NULL").drop("payload", "error")
    )


def expand_follow_ups(
    requests: DataFrame, max_history: int = 3, max_chars: int = 1000
) -> DataFrame:
    """Return each valid request's ``turn_no`` and a ``search_text`` prefixed with its session's previous questions.

    Up to ``max_history`` previous questions are included, subject to ``max_chars``; ``n_earlier`` is the count.
    Requests are deduplicated by ``request_id``, and those without a ``session_id`` are single-turn sessions.
    """
    session_key = ["session_id", "_alone"]
    is_skewed = has_hot_key(requests.dropna(subset="session_id"), ["session_id"])
    questions = get_valid_questions(requests.dropDuplicates(["request_id"])).selectExpr(
        "request_id",
        "session_id",
        "requested_at",
        "question",
        "if(session_id IS NULL, request_id, NULL) AS _alone",
    )
    # Partition long sessions into pages, repeating each page's last turns in the next to preserve history.
    page_size = max(get_hot_key_threshold(requests.sparkSession), max_history)
    history_window = (
        Window.partitionBy(*session_key, "_page")
        .orderBy("turn_no")
        .rowsBetween(-max_history, Window.currentRow)
    )
    suffixes_expr = "transform(_recent, (question, i) -> array_join(slice(_recent, i + 1, size(_recent)), '\n'))"
    candidates_expr = f"filter({suffixes_expr}, (text, i) -> length(text) <= {max_chars} OR i = size(_recent) - 1)"
    return (
        with_row_number(
            questions,
            "turn_no",
            session_key,
            ["requested_at", "request_id"],
            hot=is_skewed,
        )
        .withColumn(
            "_page",
            expr(
                f"explode(sequence(turn_no DIV {page_size}, (turn_no + {max_history}) DIV {page_size}))"
            ),
        )
        .withColumn("_recent", collect_list("question").over(history_window))
        .filter(f"_page = turn_no DIV {page_size}")
        .selectExpr(
            "request_id", "session_id", "int(turn_no)", f"{candidates_expr} AS _fitting"
        )
        .selectExpr(
            "* EXCEPT (_fitting)",
            "size(_fitting) - 1 AS n_earlier",
            "_fitting[0] AS search_text",
        )
    )
