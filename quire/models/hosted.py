"""HTTP clients for models served through the common ``embeddings`` and ``chat/completions`` JSON APIs."""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from quire.models.base import (
    ChatModel,
    Embedder,
    ModelLimits,
    ModelError,
    ModelRefusalError,
    ModelUnavailableError,
    Prompt,
)
from quire.models.offline import ExtractiveChat, HashingEmbedder

HOSTED_LIMITS = ModelLimits(
    batch_size=128,
    batch_chars=100_000,
    max_tasks=8,
    calls_per_second=40.0,
    attempts=5,
    backoff_seconds=1.0,
    max_failures_in_a_row=20,
    concurrent_calls=16,
)

# HTTP statuses that indicate invalid input: bad request, too large and unprocessable.
_REFUSED_STATUSES = (400, 413, 422)
# HTTP statuses that indicate misconfiguration: unauthorised, forbidden and not found.
_FATAL_STATUSES = (401, 403, 404)
_OFFLINE_MODELS = {"embedding": HashingEmbedder, "chat": ExtractiveChat}


@dataclass(frozen=True)
class Endpoint:
    """An HTTP model serving endpoint.

    ``token_variable`` is the name of the executor environment variable that holds the bearer token.
    This keeps the secret out of query plans, logs and pickled tasks.
    """

    url: str
    token_variable: str | None = None
    timeout_seconds: float = 60.0
    send: Callable[..., Any] = urllib.request.urlopen

    def post(self, body: dict[str, Any]) -> dict[str, Any]:
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        if self.token_variable:
            if self.token_variable not in os.environ:
                raise ModelUnavailableError(
                    f"the executors have no environment variable {self.token_variable}"
                )
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable].strip()}"
            )
        try:
            with self.send(request, timeout=self.timeout_seconds) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            if error.code in _REFUSED_STATUSES:
                raise ModelRefusalError(f"http_{error.code}") from error
            if error.code in _FATAL_STATUSES:
                raise ModelUnavailableError(f"http_{error.code}") from error
            retry_after = error.headers.get("Retry-After", "")
            raise ModelError(
                f"http_{error.code}",
                float(retry_after) if retry_after.isdecimal() else 0.0,
            ) from error


@dataclass(frozen=True)
class HostedEmbedder:
    endpoint: Endpoint
    model_id: str
    dim: int
    limits: ModelLimits = HOSTED_LIMITS

    def load(self) -> Callable[[Sequence[str]], list[list[float]]]:
        return self._embed

    def _embed(self, texts: Sequence[str]) -> list[list[float]]:
        items = self.endpoint.post({"model": self.model_id, "input": list(texts)})[
            "data"
        ]
        return [
            item["embedding"] for item in sorted(items, key=lambda item: item["index"])
        ]


@dataclass(frozen=True)
class HostedChat:
    endpoint: Endpoint
    model_id: str
    limits: ModelLimits = HOSTED_LIMITS
    temperature: float = 0.0

    def load(self) -> Callable[[Prompt], str | None]:
        return self._reply

    def _reply(self, prompt: Prompt) -> str | None:
        messages = [{"role": "user", "content": prompt.text}]
        body = {
            "model": self.model_id,
            "messages": messages,
            "temperature": self.temperature,
        }
        return self.endpoint.post(body)["choices"][0]["message"]["content"]


def get_configured_model(
    spark: SparkSession, role: str, *, dry_run: bool = False
) -> Embedder | ChatModel:
    """Build the model for ``role`` (``embedding``, ``chat`` or ``grader``) from the Spark session config.

    Config keys are ``spark.quire.<role>.`` followed by ``url``, ``model``, ``dim`` (for embeddings),
    ``token_variable`` or any field of :class:`ModelLimits`. An unknown key or a missing ``url`` raises
    ``ValueError``. The offline model is used as a fallback only when ``dry_run`` is set and the role has no
    config. It uses the same batching and persistence settings, without rate limiting or backoff.
    """
    prefix = f"spark.quire.{role}."
    config = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    if unknown_keys := config.keys() - {
        "url",
        "model",
        "dim",
        "token_variable",
        *vars(HOSTED_LIMITS),
    }:
        raise ValueError(f"there is no setting {prefix}{min(unknown_keys)}")
    if dry_run and not config and role in _OFFLINE_MODELS:
        offline_limits = replace(
            HOSTED_LIMITS,
            calls_per_second=None,
            backoff_seconds=0.0,
            concurrent_calls=1,
        )
        return _OFFLINE_MODELS[role](limits=offline_limits)
    if "url" not in config:
        raise ValueError(f"{prefix}url is not set")
    overrides = {
        name: type(default)(config[name])
        for name, default in vars(HOSTED_LIMITS).items()
        if name in config
    }
    endpoint = Endpoint(config["url"], config.get("token_variable"))
    limits = replace(HOSTED_LIMITS, **overrides)
    if role == "embedding":
        return HostedEmbedder(endpoint, config["model"], int(config["dim"]), limits)
    return HostedChat(endpoint, config["model"], limits)
