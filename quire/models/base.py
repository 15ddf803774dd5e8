"""Model interfaces, plus batching, rate limiting and retries for model calls."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol


class ModelError(Exception):
    """A retryable call failure. ``retry_after`` is the delay requested by the model, in seconds."""

    def __init__(self, message: str, retry_after: float = 0.0):
        super().__init__(message)
        self.retry_after = retry_after


class ModelRefusalError(Exception):
    """The model rejected the input. Not retryable."""


class ModelUnavailableError(Exception):
    """The model is unavailable, e.g. due to an invalid token or a sustained outage. Fails the job."""


@dataclass(frozen=True)
class ModelLimits:
    """Batching, rate limit and retry settings. The defaults suit a model that runs in-process.

    For a shared endpoint, set ``max_tasks`` to distribute rows across exactly that many tasks. Each task gets
    an equal share of the cluster-wide ``calls_per_second`` limit and has up to ``concurrent_calls`` in flight.
    A task marks the model unavailable once ``max_failures_in_a_row`` consecutive calls exhaust their retries.
    Persisted results are committed after every ``save_minutes`` of calls.
    """

    batch_size: int = 4096
    batch_chars: int = 2_000_000
    max_tasks: int | None = None
    calls_per_second: float | None = None
    attempts: int = 3
    backoff_seconds: float = 0.0
    max_failures_in_a_row: int | None = None
    concurrent_calls: int = 1
    save_minutes: float = 10.0

    def __post_init__(self) -> None:
        if any(
            value is not None and value <= 0
            for name, value in vars(self).items()
            if name != "backoff_seconds"
        ):
            raise ValueError("limits must be positive")
        if self.calls_per_second and not self.max_tasks:
            raise ValueError(
                "a rate limit needs max_tasks, to be shared out among the tasks"
            )

    def batches(self, texts: Sequence[str]) -> Iterator[Sequence[str]]:
        """Split ``texts`` into ordered batches within both size limits. An oversized text gets its own batch."""
        start = chars = 0
        for end, text in enumerate(texts):
            if end > start and (
                end - start == self.batch_size or chars + len(text) > self.batch_chars
            ):
                yield texts[start:end]
                start, chars = end, 0
            chars += len(text)
        if texts:
            yield texts[start:]


class Embedder(Protocol):
    """A picklable specification of an embedding model."""

    model_id: str
    dim: int

    def load(self) -> Callable[[Sequence[str]], Sequence[Sequence[float]]]:
        """Return a function that maps non-empty texts to one embedding each. Called once per task."""


@dataclass(frozen=True)
class PrecomputedEmbedder:
    """Identifies the model used for precomputed embeddings supplied with the input rows."""

    model_id: str
    dim: int


class Prompt(NamedTuple):
    """A chat prompt: the rendered ``text``, and the ``question`` and ``context`` it was built from."""

    text: str
    question: str
    context: str


class ChatModel(Protocol):
    """A picklable specification of a chat model."""

    model_id: str

    def load(self) -> Callable[[Prompt], str | None]:
        """Return a function that answers a single prompt. Called once per task."""


def get_model_limits(model: Embedder | ChatModel) -> ModelLimits:
    """Return the model's ``limits`` attribute, or the defaults if it is not set."""
    return getattr(model, "limits", None) or ModelLimits()


def num_commit_batches(model: Embedder | ChatModel, n_inputs: int) -> int:
    """Return the number of commit batches, sized to take about ``save_minutes`` each at the model's rate limit."""
    limits = get_model_limits(model)
    n_calls = n_inputs / limits.batch_size if hasattr(model, "dim") else n_inputs
    return (
        math.ceil(n_calls / limits.calls_per_second / 60 / limits.save_minutes)
        if limits.calls_per_second
        else 1
    )


def describe(error: Exception) -> str:
    """Return the error message to store with a failed row."""
    return str(error) or type(error).__name__


class RateLimitedModel:
    """Wraps a loaded model with a per-task rate limit and bounded retries."""

    def __init__(self, model: Embedder | ChatModel, clock: Any = time):
        self._call = model.load()
        self._limits = limits = get_model_limits(model)
        self._interval = (
            limits.max_tasks / limits.calls_per_second
            if limits.calls_per_second
            else 0.0
        )
        self._clock = clock
        self._next_call = clock.monotonic()
        self._failures_in_a_row = 0
        self._outage: str | None = None
        self._lock = threading.Lock()

    def __call__(self, request: Any) -> Any:
        """Call the model with retries. Once it is marked unavailable, all requests fail fast without calling it."""
        for attempt in range(self._limits.attempts):
            try:
                response = self._call_in_turn(request)
            except ModelRefusalError:
                raise
            except ModelUnavailableError as error:
                self._outage = describe(error)
                raise
            except Exception as error:
                last_error = error
                delay = max(
                    self._limits.backoff_seconds * 2**attempt,
                    getattr(error, "retry_after", 0.0),
                )
                with self._lock:
                    self._next_call = max(
                        self._next_call, self._clock.monotonic() + delay
                    )
            else:
                self._failures_in_a_row = 0
                return response
        with self._lock:
            self._failures_in_a_row += 1
            if self._failures_in_a_row == self._limits.max_failures_in_a_row:
                self._outage = f"{self._failures_in_a_row} calls in a row failed: {describe(last_error)}"
                raise ModelUnavailableError(self._outage)
        raise last_error

    def for_each(self, func: Callable[[Any], None], items: Iterable[Any]) -> None:
        """Apply ``func``, which calls this model, to each item using up to ``concurrent_calls`` threads."""
        if self._limits.concurrent_calls == 1:
            list(map(func, items))
            return
        with ThreadPoolExecutor(self._limits.concurrent_calls) as pool:
            list(pool.map(func, items))

    def _call_in_turn(self, request: Any) -> Any:
        with self._lock:
            if self._outage:
                raise ModelUnavailableError(self._outage)
            now = self._clock.monotonic()
            if now < self._next_call:
                self._clock.sleep(self._next_call - now)
            self._next_call = max(now, self._next_call) + self._interval
        return self._call(request)
