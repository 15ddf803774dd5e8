"""Batch inference over DataFrames with embedding and chat models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from quire.functions.vectors import from_millionths, to_millionths, row_norms
from quire.models.base import (
    ChatModel,
    Embedder,
    ModelRefusalError,
    ModelUnavailableError,
    RateLimitedModel,
    Prompt,
    describe,
    get_model_limits,
)

# Error message prefix for rows that failed because the model was unavailable.
OUTAGE_ERROR_PREFIX = "model unavailable: "
# Approximate number of vector elements a task buffers before yielding them.
_BATCH_VALUES = 2**20
# Each batch waits for its slowest call, so amortize that wait over at least this many rounds of endpoint calls.
_CALL_ROUNDS_PER_BATCH = 8


def repartition_for_model(rows: DataFrame, model: Embedder | ChatModel) -> DataFrame:
    """Repartition ``rows`` to match the model's concurrent task limit, if it has one."""
    max_tasks = get_model_limits(model).max_tasks
    return rows.repartition(max_tasks) if max_tasks else rows


def embed_text(
    rows: DataFrame, column: str, embedder: Embedder, *, keep_failures: bool = False
) -> DataFrame:
    """Add the ``embedding`` of a text column and its ``norm``; both are null for null or empty text.

    A vector with the wrong dimension or a non-finite element fails the job. Exhausted retries and outages
    also fail the job, unless ``keep_failures`` is set, which records them in ``error`` and ``retryable``.
    """

    @arrow_udf("embedding array<float>, norm double, error string, retryable boolean")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = RateLimitedModel(embedder)
        for texts in _iter_text_batches(batches, embedder):
            matrix, failures = _embed_batch(model, embedder, texts, keep_failures)
            null_mask = np.array(
                [not text or bool(failure) for text, failure in zip(texts, failures)],
                bool,
            )
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * embedder.dim
            vectors = pa.ListArray.from_arrays(
                offsets, matrix.ravel(), mask=pa.array(null_mask)
            )
            norms = pa.array(row_norms(matrix.astype(np.float64)), mask=null_mask)
            yield _to_result_struct({"embedding": vectors, "norm": norms}, failures)

    output_columns = (
        ["embedding", "norm", "error", "retryable"]
        if keep_failures
        else ["embedding", "norm"]
    )
    return _with_struct_fields(
        repartition_for_model(rows, embedder),
        embed.asNondeterministic()(column),
        output_columns,
    )


def neighbour_similarities(column: str, embedder: Embedder) -> Column:
    """Compute the cosine similarity of adjacent texts in an array, to six decimal places (0 for a zero vector)."""

    @arrow_udf("array<double>")
    def compute_similarities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = RateLimitedModel(embedder)
        for batch in batches:
            previous_vector = np.zeros((1, embedder.dim))
            cosines = [np.zeros(0)]
            for texts in get_model_limits(embedder).batches(
                batch.flatten().to_pylist()
            ):
                matrix = _validate_embeddings(
                    model(texts), len(texts), embedder
                ).astype(np.float64)
                norms = row_norms(matrix)
                unit_vectors = np.vstack(
                    [previous_vector, matrix / np.where(norms, norms, 1)[:, None]]
                )
                cosines.append(
                    np.einsum("ij,ij->i", unit_vectors[:-1], unit_vectors[1:])
                )
                previous_vector = unit_vectors[-1:]
            scores = from_millionths(to_millionths(np.concatenate(cosines)))
            end_offsets = np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            yield pa.array(
                [row_scores[1:] for row_scores in np.split(scores, end_offsets)[:-1]],
                pa.list_(pa.float64()),
            )

    return compute_similarities.asNondeterministic()(column)


def generate(
    prompts: DataFrame, chat_model: ChatModel, *, keep_outage: bool = False
) -> DataFrame:
    """Call the model with each row's ``prompt``, ``question`` and ``context``, and add its ``reply``.

    A call that exhausts its retries affects only its own row: ``error`` holds the reason, and
    ``retryable`` indicates whether a later run might succeed. An outage fails the job, unless
    ``keep_outage`` is set, which records it as the error of each remaining row.
    """

    @arrow_udf("reply string, error string, retryable boolean")
    def generate_reply(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        model = RateLimitedModel(chat_model)
        for columns in batches:
            yield _generate_batch_replies(model, columns, keep_outage)

    result = generate_reply.asNondeterministic()(
        "prompt", expr("coalesce(question, '')"), "context"
    )
    return _with_struct_fields(
        repartition_for_model(prompts, chat_model),
        result,
        ["reply", "error", "retryable"],
    )


def _generate_batch_replies(
    model: RateLimitedModel, columns: Sequence[pa.Array], keep_outage: bool
) -> pa.StructArray:
    """Generate replies for a batch, converting each prompt to Python strings only at call time to save memory."""
    replies = [None] * len(columns[0])
    failures = [None] * len(columns[0])

    def call_model(index: int) -> None:
        try:
            text = model(Prompt(*(column[index].as_py() for column in columns)))
            replies[index] = None if text is None else text.encode(errors="replace")
        except Exception as error:
            if isinstance(error, ModelUnavailableError) and not keep_outage:
                raise
            failures[index] = error

    model.for_each(call_model, range(len(replies)))
    return _to_result_struct({"reply": pa.array(replies, pa.string())}, failures)


def _iter_text_batches(
    batches: Iterator[pa.Array], embedder: Embedder
) -> Iterator[list[str | None]]:
    """Split batches to bound the memory used by their vectors, since Spark sizes batches by the input text only."""
    limits, step = get_model_limits(embedder), max(1, _BATCH_VALUES // embedder.dim)
    if limits.max_tasks or limits.concurrent_calls > 1:
        texts_per_round = limits.batch_size * limits.concurrent_calls
        step = max(step // texts_per_round, _CALL_ROUNDS_PER_BATCH) * texts_per_round
    return (
        batch[start : start + step].to_pylist()
        for batch in batches
        for start in range(0, len(batch), step)
    )


def _embed_batch(
    model: RateLimitedModel,
    embedder: Embedder,
    texts: Sequence[str | None],
    keep_failures: bool,
) -> tuple[np.ndarray, list[Exception | None]]:
    matrix = np.zeros((len(texts), embedder.dim), np.float32)
    failures = [None] * len(texts)

    def embed(batch_indices: list[int]) -> None:
        # Use a stack: a recursive closure would form a reference cycle and keep every matrix alive until GC runs.
        pending = [batch_indices]
        while pending:
            indices = pending.pop()
            try:
                vectors = model([texts[index] for index in indices])
            except Exception as error:
                if isinstance(error, ModelRefusalError) and len(indices) > 1:
                    # Bisect a rejected batch to isolate the offending text.
                    pending += [
                        indices[len(indices) // 2 :],
                        indices[: len(indices) // 2],
                    ]
                elif keep_failures:
                    for index in indices:
                        failures[index] = error
                else:
                    raise
            else:
                matrix[indices] = _validate_embeddings(vectors, len(indices), embedder)

    non_empty_indices = (index for index, text in enumerate(texts) if text)
    batches = get_model_limits(embedder).batches([text for text in texts if text])
    model.for_each(
        embed, ([next(non_empty_indices) for _ in batch] for batch in batches)
    )
    return matrix, failures


def _validate_embeddings(
    vectors: Sequence[Sequence[float]], n_texts: int, embedder: Embedder
) -> np.ndarray:
    if len(vectors) != n_texts or any(
        len(vector) != embedder.dim for vector in vectors
    ):
        raise ValueError(
            f"{embedder.model_id} must return one vector of dimension {embedder.dim} per text"
        )
    matrix = np.asarray(vectors, np.float32)
    if not np.isfinite(matrix).all():
        raise ValueError(f"{embedder.model_id} returned a vector that is not finite")
    return matrix


def _to_result_struct(
    results: dict[str, pa.Array], failures: Sequence[Exception | None]
) -> pa.StructArray:
    errors = pa.array(
        [
            f
            and OUTAGE_ERROR_PREFIX * isinstance(f, ModelUnavailableError) + describe(f)
            for f in failures
        ],
        pa.string(),
    )
    retryable = pa.array(
        [bool(f) and not isinstance(f, ModelRefusalError) for f in failures], pa.bool_()
    )
    return pa.StructArray.from_arrays(
        [*results.values(), errors, retryable], [*results, "error", "retryable"]
    )


def _with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    fields = {name: col(f"_result.{name}") for name in field_names}
    return rows.withColumn("_result", struct).withColumns(fields).drop("_result")
