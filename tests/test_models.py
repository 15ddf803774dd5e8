"""Tests for model inference: batching, rate limiting, retries, hosted clients and result caching."""

import gc
import weakref
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quire.models.base import (
    ModelLimits,
    ModelError,
    ModelUnavailableError,
    RateLimitedModel,
    Prompt,
)
from quire.models.hosted import (
    HOSTED_LIMITS,
    Endpoint,
    HostedChat,
    HostedEmbedder,
    get_configured_model,
)
from quire.models.offline import ExtractiveChat, HashingEmbedder
from quire.operators.inference import _embed_batch, embed_text, generate
from quire.operators.saved_calls import embed_with_cache, generate_with_cache
from quire.plans import hosted
from quire.plans.answers_sql import REPLAYED_ANSWERS
from quire.session import session_settings
from tests import brute_force as plain
from tests.fakes import (
    CallLog,
    EchoChat,
    FakeClock,
    FakeService,
    LoggingEmbedder,
    SlowChat,
)
from tests.support import assert_matches_sql, assert_rows, create_df

# Placeholder URL; the tests never connect to it.
URL = "https://models.invalid/v1"


def texts(spark, values):
    return create_df(spark, [(value,) for value in values], "text string")


@given(
    st.lists(
        st.text(min_size=1, max_size=30) | st.text("aA𠮷İΣ\0", min_size=1), min_size=1
    ),
    st.integers(1, 300),
)
def test_batched_hash_embeddings_match_per_text_embeddings(values, dim):
    assert np.array_equal(
        HashingEmbedder(dim).load()(values),
        [plain.embed(value, dim) for value in values],
    )


@given(st.lists(st.text(max_size=12)), st.integers(1, 4), st.integers(1, 20))
def test_batching_preserves_texts_and_respects_limits(values, max_size, max_chars):
    batches = list(
        ModelLimits(batch_size=max_size, batch_chars=max_chars).batches(values)
    )
    assert [value for batch in batches for value in batch] == values
    assert all(
        len(batch) == 1
        or 1 < len(batch) <= max_size
        and len("".join(batch)) <= max_chars
        for batch in batches
    )


def test_rate_limit_is_divided_across_tasks(tmp_path):
    clock = FakeClock()
    endpoint = Endpoint(URL, send=FakeService(CallLog(tmp_path)))
    model = RateLimitedModel(
        HostedChat(endpoint, "chat", ModelLimits(max_tasks=4, calls_per_second=2)),
        clock,
    )
    assert [model(Prompt("hello", "", "")) for _ in range(4)] == ["made-up reply"] * 4
    assert clock.now == 6


def test_retries_are_bounded_and_respect_retry_after(tmp_path):
    clock, calls = FakeClock(), CallLog(tmp_path)
    throttled = Endpoint(URL, send=FakeService(calls, status=429))
    with pytest.raises(ModelError, match="http_429"):
        RateLimitedModel(
            HostedChat(throttled, "chat", ModelLimits(attempts=4, backoff_seconds=3)),
            clock,
        )(Prompt("hi", "", ""))
    assert len(calls.entries()) == 4 and clock.now == 7 + 7 + 12


@pytest.mark.parametrize("status, n_calls", [(401, 1), (503, 2 * 3)])
def test_job_fails_fast_on_auth_error_or_sustained_outage(
    spark, tmp_path, status, n_calls
):
    calls = CallLog(tmp_path)
    limits = ModelLimits(max_tasks=1, attempts=2, max_failures_in_a_row=3)
    prompts = spark.range(100).selectExpr(
        "string(id) AS prompt", "'' AS question", "'' AS context"
    )
    with pytest.raises(Exception, match=f"http_{status}"):
        generate(
            prompts,
            HostedChat(Endpoint(URL, send=FakeService(calls, status)), "chat", limits),
        ).collect()
    assert len(calls.entries()) == n_calls


def test_token_is_read_from_environment(tmp_path, monkeypatch):
    # Dummy token for this test.
    monkeypatch.setenv("MODEL_TOKEN", "not-a-real-token")
    endpoint = Endpoint(URL, "MODEL_TOKEN", send=FakeService(CallLog(tmp_path)))
    endpoint.post({})
    assert CallLog(tmp_path).entries()[0]["token"] == "Bearer not-a-real-token"


def test_hosted_model_is_configured_from_session_settings(spark):
    settings = {
        "url": URL,
        "model": "small",
        "dim": "3",
        "batch_size": "5",
        "calls_per_second": "0.5",
    }
    with session_settings(
        spark,
        {f"spark.quire.embedding.{key}": value for key, value in settings.items()},
    ):
        model = get_configured_model(spark, "embedding")
    assert (model.endpoint.url, model.model_id, model.dim) == (URL, "small", 3)
    assert (model.limits.batch_size, model.limits.calls_per_second) == (5, 0.5)


def test_falls_back_to_offline_model_only_in_dry_run(spark, tiny_data_dir, tmp_path):
    assert isinstance(
        get_configured_model(spark, "embedding", dry_run=True), HashingEmbedder
    )
    with pytest.raises(ValueError, match="embedding.url is not set"):
        hosted.embed_with_hosted_model(spark, tiny_data_dir, out=str(tmp_path))
    with session_settings(spark, {"spark.quire.chat.uri": URL}), pytest.raises(
        ValueError, match="no setting"
    ):
        get_configured_model(spark, "chat", dry_run=True)


def test_hosted_embedder_respects_batch_and_rate_limits(spark, tmp_path):
    calls = CallLog(tmp_path / "log")
    values = ["x" * n for n in range(1, 40)]
    limits = ModelLimits(batch_size=4, max_tasks=2, calls_per_second=20)
    model = HostedEmbedder(Endpoint(URL, send=FakeService(calls)), "small", 2, limits)
    result = embed_with_cache(
        texts(spark, [*values, *values, "rejected", "", None]),
        "text",
        model,
        f"{tmp_path}/saved",
    )
    assert_rows(
        result.select("text", "embedding", "error"),
        [(value, [float(len(value)), 1.0], None) for value in values * 2]
        + [("rejected", None, "http_400"), ("", None, None), (None, None, None)],
    )
    batches = [call["input"] for call in calls.entries()]
    call_times = [call["at"] for call in calls.entries()]
    assert max(map(len, batches)) == 4
    assert (
        sorted(value for batch in batches if "rejected" not in batch for value in batch)
        == values
    )
    assert len(call_times) <= limits.max_tasks + 1 + limits.calls_per_second * (
        max(call_times) - min(call_times)
    )


def test_job_fails_on_dimension_mismatch_or_outage(spark, tmp_path):
    with pytest.raises(Exception, match="dimension 8"):
        embed_text(
            texts(spark, ["a"]),
            "text",
            LoggingEmbedder(CallLog(tmp_path), dim=8),
            keep_failures=True,
        ).collect()
    with pytest.raises(Exception, match="outage"):
        embed_text(
            texts(spark, ["a"]),
            "text",
            LoggingEmbedder(CallLog(tmp_path), fails_on="a"),
        ).collect()


def test_restart_retries_only_transient_failures(spark, tmp_path):
    rows = [(text, None, "") for text in ("fine", "fine", "refuse", "flaky")]
    prompts = create_df(spark, rows, "prompt string, question string, context string")
    first_log = CallLog(tmp_path / "first")
    second_log = CallLog(tmp_path / "second")
    cache_path = f"{tmp_path}/saved"
    cached_rows = [("fine", "fine", None)] * 2 + [("refuse", None, "refused")]

    replies = generate_with_cache(
        prompts, EchoChat(first_log, fails_on="flaky"), cache_path
    )
    assert_rows(
        replies.select("prompt", "reply", "error"),
        [*cached_rows, ("flaky", None, "TimeoutError")],
    )
    assert first_log.texts() == ["fine", "flaky", "flaky", "flaky", "refuse"]

    replies = generate_with_cache(prompts, EchoChat(second_log), cache_path)
    assert_rows(
        replies.select("prompt", "reply", "error"),
        [*cached_rows, ("flaky", "flaky", None)],
    )
    assert second_log.texts() == ["flaky"]


@pytest.mark.parametrize(
    "verdict, expected",
    [
        ('Grades: {"correctness": 4, "faithfulness": 2}.', (False, 4.0, 2.0)),
        ('{"correctness": 9, "faithfulness": "good"}', (True, None, None)),
    ],
)
def test_hosted_grader_response_is_parsed_leniently(
    spark, tiny_data_dir, tmp_path, verdict, expected
):
    # The grader's responses are stubbed for this test.
    grader = HostedChat(
        Endpoint(URL, send=FakeService(CallLog(tmp_path), chat_reply=verdict)),
        "grader",
        ModelLimits(),
    )
    mean_grades = hosted.judge_replies_with_model(spark, tiny_data_dir, grader=grader)
    assert_rows(
        mean_grades.selectExpr(
            "n_ungraded = n_replies", "correctness", "faithfulness"
        ).distinct(),
        [expected],
    )


def test_cache_survives_outage_and_slow_calls_run_concurrently_within_rate_limit(
    spark, tmp_path
):
    prompts = spark.range(300).selectExpr(
        "string(id) AS prompt", "'' AS question", "'' AS context"
    )
    first_log = CallLog(tmp_path / "first")
    second_log = CallLog(tmp_path / "second")
    cache_path = f"{tmp_path}/saved"
    with pytest.raises(ModelUnavailableError, match="outage"):
        generate_with_cache(prompts, SlowChat(first_log, down_after=270), cache_path)
    replies = generate_with_cache(prompts, SlowChat(second_log), cache_path)
    assert_rows(
        replies.select("prompt", "reply"), [(str(n), str(n)) for n in range(300)]
    )
    assert (
        len(first_log.entries()) >= 270
        and len(first_log.entries()) + len(second_log.entries()) == 300
    )

    start_times = np.sort(first_log.entries())
    assert len(
        start_times
    ) <= HOSTED_LIMITS.max_tasks + 1 + HOSTED_LIMITS.calls_per_second * np.ptp(
        start_times
    )
    concurrent_calls = np.searchsorted(
        start_times, start_times + SlowChat.seconds
    ) - np.arange(len(start_times))
    assert concurrent_calls.max() > HOSTED_LIMITS.max_tasks


def test_hosted_chain_caches_question_and_chunk_embeddings_across_runs(
    spark, tiny_data_dir, tmp_path
):
    calls = CallLog(tmp_path / "calls")
    limits = replace(HOSTED_LIMITS, calls_per_second=None)
    models = {
        "embedder": LoggingEmbedder(calls, limits=limits),
        "chat_model": ExtractiveChat(limits=limits),
    }
    sql = f"SELECT request_id, answer, sources FROM ({REPLAYED_ANSWERS})"
    embedded = []
    for _ in range(2):
        answers = hosted.run_chain_with_hosted_models(
            spark, tiny_data_dir, out=f"{tmp_path}/out", **models
        )
        assert_matches_sql(
            answers.select("request_id", "answer", "sources"), sql, tiny_data_dir
        )
        embedded.append(calls.texts())
    assert embedded[0] == embedded[1] and {
        row.question for row in answers.collect()
    } < set(embedded[0])


def test_high_dimensional_embedding_batches_respect_byte_limit(spark, tmp_path):
    calls = CallLog(tmp_path / "calls")
    values = [None, "", *(f"text {i}" for i in range(1500))]

    class WideEmbedder(HashingEmbedder):
        def load(self):
            return lambda batch: calls.add(batch) or self._embed(batch)

    embedded = embed_text(
        texts(spark, values).coalesce(1), "text", WideEmbedder(2048)
    ).select("text", "norm")
    norms = np.linalg.norm(HashingEmbedder(2048).load()(values[2:]), axis=1).tolist()
    assert_rows(embedded, zip(values, [None, None, *norms]))
    assert max(map(len, calls.entries())) * 2048 * 4 <= 4 * 2**20


def test_batch_vectors_are_freed_without_gc():
    gc.disable()
    try:
        vectors_ref = weakref.ref(
            _embed_batch(
                RateLimitedModel(HashingEmbedder()), HashingEmbedder(), ["text"], False
            )[0]
        )
        assert vectors_ref() is None
    finally:
        gc.enable()
