"""A persistent, incrementally committed cache of model results that avoids repeating paid calls after a restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quire.functions.text import fingerprint
from quire.models.base import (
    ChatModel,
    Embedder,
    ModelUnavailableError,
    num_commit_batches,
)
from quire.operators.inference import OUTAGE_ERROR_PREFIX, embed_text, generate
from quire.operators.skew import skew_join
from quire.sources.storage import materialize, new_storage_path
from quire.sources.versioned import VersionedTable


def embed_with_cache(
    df: DataFrame, column: str, embedder: Embedder, cache_dir: str
) -> DataFrame:
    """Run ``embed_text`` once per distinct text, keeping failed rows and caching results across runs."""
    call_model = partial(
        embed_text, column=column, embedder=embedder, keep_failures=True
    )
    return _run_on_distinct_values(df, [column], call_model, embedder, cache_dir)


def generate_with_cache(
    prompts: DataFrame, chat_model: ChatModel, cache_dir: str
) -> DataFrame:
    """Run ``generate`` once per distinct prompt, caching results across runs."""
    call_model = partial(generate, chat_model=chat_model, keep_outage=True)
    return _run_on_distinct_values(
        prompts, ["prompt", "question", "context"], call_model, chat_model, cache_dir
    )


def run_with_cache(
    inputs: DataFrame,
    n_inputs: int,
    key: Sequence[str],
    call_model: Callable[[DataFrame], DataFrame],
    model: Embedder | ChatModel,
    cache_dir: str,
) -> DataFrame:
    """Return ``call_model(inputs)``, computing only the keys not yet cached for ``model`` in ``cache_dir``.

    ``key`` must be unique and non-null, and must change whenever the model's input does. New results
    are committed every ``save_minutes`` of calls, which bounds the work lost if the job is killed. An
    outage loses no results: the partial batch is committed before :class:`ModelUnavailableError` is
    raised. Other results marked ``retryable`` are returned as usual and retried on the next run.
    """
    cache_table = VersionedTable(
        inputs.sparkSession,
        f"{cache_dir}/{sha256(model.model_id.encode()).hexdigest()[:16]}",
    )

    def commit_batch(batch: DataFrame) -> DataFrame:
        results = cache_table.append(call_model(batch))
        if (
            outage_error := results.filter(col("error").startswith(OUTAGE_ERROR_PREFIX))
            .agg(F.max("error"))
            .first()[0]
        ):
            raise ModelUnavailableError(outage_error)
        return results

    def run_batches(pending: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.union,
            map(
                commit_batch, _parts(pending, key, num_commit_batches(model, n_inputs))
            ),
        )

    if not cache_table.exists():
        return run_batches(inputs)
    cached_results = cache_table.read().filter("NOT retryable")
    new_results = run_batches(inputs.join(cached_results, list(key), "left_anti"))
    output_columns = [
        name for name in new_results.columns if name not in inputs.columns
    ]
    return new_results.union(
        inputs.join(cached_results.select(*key, *output_columns), list(key)).select(
            new_results.columns
        )
    )


def _run_on_distinct_values(
    df: DataFrame,
    columns: Sequence[str],
    call_model: Callable[[DataFrame], DataFrame],
    model: Embedder | ChatModel,
    cache_dir: str,
) -> DataFrame:
    key = ["_call_id"]
    df = materialize(df.withColumn("_call_id", fingerprint(*columns)))
    distinct_inputs = df.select(*key, *columns).dropDuplicates(key)
    results = run_with_cache(
        distinct_inputs,
        df.count(),
        key,
        lambda batch: call_model(batch).drop(*columns),
        model,
        cache_dir,
    )
    return skew_join(df, results, key).drop(*key)


def _parts(df: DataFrame, key: Sequence[str], n_batches: int) -> list[DataFrame]:
    if n_batches <= 1:
        return [df]
    staging_dir = new_storage_path(df.sparkSession, "pending")
    with_batch_id = df.withColumn("save_part", pmod(xxhash64(*key), lit(n_batches)))
    with_batch_id.hint("rebalance", "save_part").write.partitionBy("save_part").parquet(
        staging_dir
    )
    staged = df.sparkSession.read.schema(with_batch_id.schema).parquet(staging_dir)
    return [
        staged.filter(f"save_part = {batch_id}").drop("save_part")
        for batch_id in range(n_batches)
    ]
