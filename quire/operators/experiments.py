"""Run chunking experiments, record runs, and promote the best runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit, min_by, struct

from quire.models.base import Embedder
from quire.operators.chain import Chain
from quire.operators.chunking import chunk_fixed
from quire.operators.inference import embed_text
from quire.operators.retrieval_metrics import score_chunk_retrieval
from quire.operators.search import VectorSearch
from quire.operators.skew import join_item_columns, top_k_per_key
from quire.sources.storage import materialize
from quire.sources.versioned import VersionedTable

RUN_SETTINGS = ["top_k", "max_chars", "prompt_template"]


def record_runs(runs: DataFrame, path: str, run_column: str) -> DataFrame:
    """Upsert ``runs`` into the table at ``path``, keyed by ``experiment`` and ``run_column``, and return them.

    Recording a run again replaces its row and leaves other runs unchanged.
    """
    runs = materialize(runs)
    VersionedTable(runs.sparkSession, path).upsert(runs, ["experiment", run_column])
    return runs


def select_best_runs(
    runs: DataFrame, run_hits: DataFrame, judgments: DataFrame
) -> DataFrame:
    """Return each experiment's best finished run by ``mrr`` and its runner-up. Ties go to the earliest run."""
    finished_runs = runs.filter("status = 'FINISHED'")
    mrr = expr("round(coalesce(mrr, 0), 9)")
    scored_runs = score_chunk_retrieval(finished_runs, run_hits, judgments).withColumn(
        "mrr", mrr
    )
    top_two_runs = top_k_per_key(
        scored_runs, ["experiment"], [desc("mrr"), "started_at", "run_id"], 2
    )
    best_runs = top_two_runs.groupBy("experiment").agg(
        min_by(struct("run_id", "mrr", *RUN_SETTINGS), "rank").alias("winner"),
        expr("max(if(rank = 2, run_id, NULL)) AS runner_up_id"),
    )
    candidate_counts = finished_runs.groupBy("experiment").agg(
        expr("count(*) AS n_candidates")
    )
    return candidate_counts.join(best_runs, "experiment").select(
        "experiment", "n_candidates", "winner.*", "runner_up_id"
    )


def register_best_runs(
    best_runs: DataFrame, registry: VersionedTable, chain: str
) -> None:
    """Register each experiment's best settings as the next ``version`` of ``chain`` for that experiment.

    Runs that are already registered as the latest version are skipped.
    """
    registry_key = ["chain", "experiment"]
    entries = best_runs.select(
        lit(chain).alias("chain"), "experiment", "run_id", "mrr", *RUN_SETTINGS
    )
    if not registry.exists():
        registry.append(entries.withColumn("version", lit(1)))
        return
    versions = registry.read().groupBy(registry_key)
    latest_versions = versions.agg(
        expr("max(version) AS version"), expr("max_by(run_id, version) AS _held")
    )
    changed = (
        entries.join(latest_versions, registry_key, "left")
        .filter("NOT run_id <=> _held")
        .drop("_held")
    )
    if not changed.isEmpty():
        registry.append(changed.withColumn("version", expr("coalesce(version, 0) + 1")))


@dataclass(frozen=True)
class Deployment:
    """A reference to a registered chain version and its source run. If all fields are None, the defaults apply."""

    experiment: str | None = None
    version: int | None = None
    run_id: int | None = None

    def load(self, registry: VersionedTable, defaults: Chain) -> Chain:
        """Override ``defaults`` with the settings registered under its name, ignoring nulls and non-positive limits."""
        if self.version is None:
            return defaults
        lookup_key = struct(lit(defaults.name), lit(self.experiment), lit(self.version))
        entry = (
            registry.read()
            .filter(struct("chain", "experiment", "version") == lookup_key)
            .first()
        )
        if entry is None:
            raise LookupError(
                f"{defaults.name} has no version {self.version} from the experiment {self.experiment}"
            )
        overrides = {
            name: entry[name]
            for name in ("top_k", "max_chars")
            if (entry[name] or 0) >= 1
        }
        template = (
            defaults.template
            if entry.prompt_template is None
            else entry.prompt_template
        )
        return replace(defaults, template=template, **overrides)


def deploy_best_run(
    best_runs: DataFrame, runs: DataFrame, registry: VersionedTable, chain: str
) -> Deployment:
    """Register the best runs and select the one with the highest ``mrr``. Ties go to the earliest run."""
    register_best_runs(best_runs, registry, chain)
    candidates = best_runs.select("run_id", "mrr").join(
        runs.select("run_id", "started_at"), "run_id"
    )
    registered = candidates.join(
        registry.read().filter(col("chain") == chain).drop("mrr"), "run_id"
    )
    best = registered.orderBy(
        desc("mrr"), "started_at", "run_id", desc("version")
    ).first()
    return (
        Deployment(best.experiment, best.version, best.run_id) if best else Deployment()
    )


def score_chunk_sizes(
    documents: DataFrame,
    questions: DataFrame,
    embedder: Embedder,
    sizes: Sequence[int],
    k: int = 5,
) -> DataFrame:
    """Compute hit rate and MRR per ``chunk_size``. A chunk is relevant if it contains the expected phrase.

    Chunks overlap by a fifth of their size. All sizes are embedded and searched in the same job.
    """
    sizes = sorted(set(sizes))
    chunk_key = ["doc_id", "chunk_no", "chunk_size"]
    exploded_sizes = explode(lit(sizes)).alias("chunk_size")
    documents = materialize(documents.select("doc_id", "text"))
    chunks_per_size = [
        chunk_fixed(documents, size, size // 5).selectExpr("*", f"{size} AS chunk_size")
        for size in sizes
    ]
    chunks = reduce(DataFrame.union, chunks_per_size)
    labeled_questions = questions.filter("expected_phrase != ''").select(
        "question_id", "question", "expected_phrase"
    )
    queries = materialize(embed_text(labeled_questions, "question", embedder)).select(
        "*", exploded_sizes
    )

    search = VectorSearch(
        embedder.dim,
        query_id=["question_id", "chunk_size"],
        item_id=chunk_key,
        within="chunk_size",
    )
    hits = search.exact(queries, embed_text(chunks, "content", embedder), k)
    first_relevant_ranks = (
        join_item_columns(hits, chunks.select(*chunk_key, "content"), chunk_key)
        .join(labeled_questions, "question_id")
        .filter("contains(content, expected_phrase)")
        .groupBy("chunk_size", "question_id")
        .agg(expr("min(rank) AS rank"))
    )
    hit_stats = first_relevant_ranks.groupBy("chunk_size").agg(
        expr("count(*) AS hits"), expr("sum(1 / rank) AS reciprocals")
    )
    return (
        labeled_questions.selectExpr("count(*) AS n_questions")
        .select("*", exploded_sizes)
        .join(chunks.groupBy("chunk_size").count(), "chunk_size", "left")
        .join(hit_stats, "chunk_size", "left")
        .fillna(0)
        .selectExpr(
            "chunk_size",
            "count AS n_chunks",
            "n_questions",
            "try_divide(hits, n_questions) AS hit_rate",
            "try_divide(reciprocals, n_questions) AS mrr",
        )
    )
