"""Retrieval-augmented generation (RAG) chain (Lewis et al., 2020): embed, retrieve, build the prompt and generate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from quire.functions.text import fingerprint
from quire.models.base import ChatModel, Embedder, PrecomputedEmbedder
from quire.models.offline import ExtractiveChat, HashingEmbedder
from quire.operators.contexts import (
    DEFAULT_MAX_CHARS,
    DEFAULT_TEMPLATE,
    SEARCH_KEY,
    deduplicate_hits,
    truncate_content,
    aggregate_contexts,
    build_logged_prompts,
    with_prompts,
)
from quire.operators.index import IndexVersion
from quire.operators.inference import embed_text, generate
from quire.operators.saved_calls import embed_with_cache, generate_with_cache
from quire.operators.search import VectorSearch
from quire.operators.skew import join_item_columns, skew_join
from quire.sources.catalog import validate_name
from quire.sources.storage import materialize


@dataclass(frozen=True)
class Chain:
    """A configured RAG chain that answers a DataFrame of ``question_id, question`` rows in batch.

    An optional ``top_k`` column lowers the chain's ``top_k`` per question. With a
    :class:`PrecomputedEmbedder`, questions must have an ``embedding`` column. ``within`` is an
    equi-join key between questions and chunks, ``n_probe`` limits the number of IVF lists searched,
    and ``tie_order`` lists the columns that identify a chunk and break score ties.
    """

    name: str = "document_qa"
    embedder: Embedder | PrecomputedEmbedder = HashingEmbedder()
    chat_model: ChatModel = ExtractiveChat()
    top_k: int = 5
    max_chars: int = DEFAULT_MAX_CHARS
    template: str = DEFAULT_TEMPLATE
    within: str | None = None
    n_probe: int | None = None
    tie_order: Sequence[str] = ("chunk_id",)

    def __post_init__(self) -> None:
        validate_name(self.name, "chain")
        if self.top_k < 1 or self.max_chars < 1:
            raise ValueError("top_k and max_chars must be positive")

    def retrieve(
        self, questions: DataFrame, index: IndexVersion, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return hits with ``question_id``, the ``tie_order`` and ``carry`` columns, ``score`` and ``rank``."""
        return self._search(questions, index, self._entries(questions, index), carry)

    def _entries(self, questions: DataFrame, index: IndexVersion) -> DataFrame:
        return (
            index.entries_for(questions.select(self.within))
            if self.within
            else index.entries
        )

    def _search(
        self,
        questions: DataFrame,
        index: IndexVersion,
        entries: DataFrame,
        carry: Sequence[str],
    ) -> DataFrame:
        index.require_model(self.embedder)
        centroids = None if self.n_probe is None else index.require_lists()
        if not isinstance(self.embedder, PrecomputedEmbedder):
            questions = materialize(
                embed_text(questions, "question", self.embedder).drop("question")
            )
        top_k_col = "top_k" if "top_k" in questions.columns else None
        queries = questions.fillna({top_k_col: self.top_k}) if top_k_col else questions
        search = VectorSearch(
            self.embedder.dim, item_id=self.tie_order, carry=carry, within=self.within
        )
        if centroids is None:
            return search.exact(queries, entries, self.top_k, own_k=top_k_col)
        return search.probed(
            queries, entries, centroids, self.n_probe, self.top_k, own_k=top_k_col
        )

    def prompts(self, questions: DataFrame, index: IndexVersion) -> DataFrame:
        """Return each question with its ``context``, ``sources``, ``prompt`` and the best hit's ``top_score``.

        Ranking uses only ids and scores. The chunk text is joined afterwards, reading only the parts
        of the index that were searched.
        """
        tiebreak_cols = [name for name in self.tie_order if name != "chunk_id"]
        pruning_cols = [
            name
            for name in (self.n_probe and "list_id", self.within)
            if name and name not in tiebreak_cols
        ]
        entries = self._entries(questions, index)
        texts = entries.select(
            "chunk_id", *tiebreak_cols, *pruning_cols, truncate_content(self.max_chars)
        )
        hits = join_item_columns(
            self._search(questions, index, entries, pruning_cols),
            texts,
            self.tie_order,
            pruning_cols,
        )
        hits_with_limit = hits.withColumn("max_chars", lit(self.max_chars))
        contexts = aggregate_contexts(
            hits_with_limit, ["question_id"], self.top_k, ["score", *tiebreak_cols]
        )
        return with_prompts(
            questions.drop("embedding"), contexts, ["question_id"], lit(self.template)
        )

    def answer(
        self,
        questions: DataFrame,
        index: IndexVersion,
        *,
        saved_calls: str | None = None,
    ) -> DataFrame:
        """Return exactly one row per question, with the prompt columns, ``answer``, ``error`` and ``chain``.

        If ``saved_calls`` is set, embeddings and replies are cached in that directory and reused. In that
        mode, a question that fails to embed gets the embedding ``error`` and is not sent to the chat model.
        """
        if saved_calls is None:
            replies = generate(self.prompts(questions, index), self.chat_model)
        elif isinstance(self.embedder, PrecomputedEmbedder):
            replies = generate_with_cache(
                self.prompts(questions, index), self.chat_model, saved_calls
            )
        else:
            embedded = materialize(
                embed_with_cache(
                    questions, "question", self.embedder, f"{saved_calls}/questions"
                )
            )
            precomputed_chain = replace(
                self,
                embedder=PrecomputedEmbedder(self.embedder.model_id, self.embedder.dim),
            )
            prompts = precomputed_chain.prompts(
                embedded.filter("error IS NULL").drop("norm", "error", "retryable"),
                index,
            )
            failed = embedded.filter("error IS NOT NULL").drop("embedding", "norm")
            replies = generate_with_cache(prompts, self.chat_model, saved_calls)
            replies = replies.unionByName(failed, allowMissingColumns=True)
        return replies.withColumnRenamed("reply", "answer").withColumn(
            "chain", lit(self.name)
        )

    def answer_log(
        self,
        requests: DataFrame,
        index: IndexVersion,
        *,
        saved_calls: str | None = None,
    ) -> DataFrame:
        """Add ``answer, sources, top_score, error, chain`` to a request log, answering each distinct question once."""
        dedup_cols = [
            name
            for name in ("question", "top_k", self.within)
            if name in requests.columns
        ]
        requests = materialize(requests.withColumn("_asked", fingerprint(*dedup_cols)))
        distinct_questions = requests.selectExpr(
            "_asked AS question_id", *dedup_cols
        ).distinct()
        answers = self.answer(distinct_questions, index, saved_calls=saved_calls)
        results = answers.selectExpr(
            "question_id AS _asked", "answer", "sources", "top_score", "error", "chain"
        )
        return skew_join(requests, results, ["_asked"]).drop("_asked")

    def compare_models(
        self,
        questions: DataFrame,
        index: IndexVersion,
        new_embedder: Embedder,
        new_index: IndexVersion,
    ) -> DataFrame:
        """Return each question's top hit under the current and new embedders, and the number of shared hits."""
        old_hits = self.retrieve(questions, index).withColumnsRenamed(
            {"score": "old_score", "rank": "old_rank"}
        )
        new_hits = replace(self, embedder=new_embedder).retrieve(questions, new_index)
        per_question = (
            old_hits.join(new_hits, ["question_id", "chunk_id"], "full")
            .groupBy("question_id")
            .agg(
                expr("min_by(chunk_id, old_rank) AS old_top"),
                expr("min_by(chunk_id, rank) AS new_top"),
                expr("max(old_score) AS old_score"),
                expr("max(score) AS new_score"),
                expr("int(count(old_rank + rank)) AS n_shared"),
            )
        )
        return (
            questions.select("question_id")
            .join(per_question, "question_id", "left")
            .fillna({"n_shared": 0})
        )


def backfill_replies(
    runs: DataFrame,
    questions: DataFrame,
    run_hits: DataFrame,
    chunks: DataFrame,
    run_replies: DataFrame,
    chat_model: ChatModel,
    saved_calls: str,
) -> DataFrame:
    """Return a reply for every run and question, calling the model only for those without a successful reply.

    ``origin`` is ``kept`` for the latest logged success, ``generated``, or ``failed`` with an ``error``.
    """
    succeeded = run_replies.filter("reply IS NOT NULL AND error IS NULL")
    completed = materialize(
        succeeded.groupBy(*SEARCH_KEY).agg(expr("max_by(reply, attempt) AS reply"))
    )
    existing_replies = completed.join(runs, "run_id", "left_semi").join(
        questions, "question_id", "left_semi"
    )
    pending_hits = materialize(
        deduplicate_hits(run_hits)
        .join(completed, SEARCH_KEY, "left_anti")
        .withColumnRenamed("rank", "hit_rank")
    )
    prompts = build_logged_prompts(runs, questions, pending_hits, chunks).join(
        completed, SEARCH_KEY, "left_anti"
    )
    generated = generate_with_cache(
        prompts.select(*SEARCH_KEY, "prompt", "question", "context"),
        chat_model,
        saved_calls,
    )
    return existing_replies.selectExpr(
        *SEARCH_KEY, "'kept' AS origin", "reply", "string(NULL) AS error"
    ).union(
        generated.selectExpr(
            *SEARCH_KEY, "if(error IS NULL, 'generated', 'failed')", "reply", "error"
        )
    )
