"""Config-driven, end-to-end pipeline from a folder of Word files to a table of answers with sources."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quire.models.base import get_model_limits
from quire.operators.chain import Chain
from quire.operators.chunking import validate_overlap
from quire.operators.index import VectorIndex
from quire.operators.ingestion import ChunkTable
from quire.sources.catalog import Namespace, validate_name
from quire.sources.storage import Location
from quire.sources.versioned import VersionedTable
from quire.sources.word_folder import read_word_folder, top_folder

log = logging.getLogger(__name__)

RECORDS_TABLE = "experiment_records"


@dataclass(frozen=True)
class Settings:
    """Input, output and RAG chain configuration for a workflow.

    ``raw_path`` is independent of the schema. ``run`` identifies this run within ``experiment``: reusing
    a name resumes that run, while a new name rereads the folder. A chain with ``within="folder"``
    searches only the top-level folder specified for each question.
    """

    raw_path: str
    schema: str
    catalog: str | None = None
    schema_location: str | None = None
    table: str = "chunked_contents"
    index: str = "chunk_index"
    chunk_size: int = 500
    chunk_overlap: int = 100
    chain: Chain = Chain()
    experiment: str = "default"
    run: str = "first"

    def __post_init__(self) -> None:
        for field_name in ("schema", "table", "index"):
            validate_name(getattr(self, field_name), field_name)
        validate_overlap(self.chunk_size, self.chunk_overlap)
        if not (self.raw_path and self.experiment and self.run):
            raise ValueError("raw_path, experiment and run must not be empty")
        for model in (self.chain.embedder, self.chain.chat_model):
            if not (
                getattr(model, "model_id", None)
                and callable(getattr(model, "load", None))
            ):
                raise ValueError(f"{model!r} is not a model that can be called")


class Workflow:
    """Runs the ingest, index, answer and record stages, skipping completed stages on restart.

    The chunk table, its quarantine table, ``<chain>_answers`` and ``experiment_records`` are
    written to the schema. The index is stored in a folder alongside them.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        if not Location(spark, settings.raw_path).exists():
            raise FileNotFoundError(f"there is no folder {settings.raw_path}")
        self.spark = spark
        self.settings = settings
        self.namespace = Namespace(
            spark, settings.schema, settings.catalog, settings.schema_location
        )
        self.chunks = ChunkTable(
            self.namespace, settings.table, settings.chunk_size, settings.chunk_overlap
        )
        self.index = VectorIndex(spark, self.namespace.folder(settings.index))
        self.answers_table = f"{settings.chain.name}_answers"
        self._progress = VersionedTable(
            spark, self.namespace.folder("workflow_progress")
        )

    def run(self, questions_df: DataFrame) -> DataFrame:
        """Run the pipeline and return answers to ``question_id, question`` rows. ``expected_phrase`` is optional."""
        stages = [
            (self.ingest, self.settings.table),
            (self.build_index, None),
            (lambda: self.answer(questions_df), self.answers_table),
            (self.record, RECORDS_TABLE),
        ]
        progress = self._progress.properties()
        self.namespace.attach(
            self.chunks.name,
            self.chunks.quarantine_name,
            self.answers_table,
            RECORDS_TABLE,
        )
        n_finished = (
            progress["n_finished"] if progress.get("settings") == self.describe() else 0
        )
        for stage_index, (stage, table) in enumerate(stages):
            if stage_index < n_finished and (
                table is None or self.namespace.has(table)
            ):
                log.info(
                    "skipping the finished stage that wrote %s",
                    table or self.settings.index,
                )
                continue
            # Record progress first, so that another run cannot mistake the overwritten outputs for its own.
            self._note(stage_index)
            stage()
            n_finished = stage_index + 1
        self._note(n_finished)
        return self.namespace.table(self.answers_table)

    def ingest(self) -> None:
        self.chunks.ingest(read_word_folder(self.spark, self.settings.raw_path))

    def build_index(self) -> None:
        """Build the index, or update it if an earlier run built it with the same model."""
        chunks_df = self.namespace.table(self.settings.table).withColumn(
            "folder", top_folder()
        )
        embedder = self.settings.chain.embedder
        if self.index.table.properties().get("model_id") == embedder.model_id:
            self.index.sync(chunks_df, embedder)
        else:
            self.index.build(
                chunks_df, embedder, n_lists=None if self.settings.chain.n_probe else 1
            )

    def answer(self, questions_df: DataFrame) -> None:
        if "expected_phrase" not in questions_df.columns:
            questions_df = questions_df.withColumn(
                "expected_phrase", expr("string(NULL)")
            )
        chain = replace(self.settings.chain, tie_order=("path", "chunk_no"))
        input_df = questions_df.select(
            "question_id", "question", "expected_phrase", *filter(None, [chain.within])
        )
        # Persist the results of calls to a shared endpoint to avoid repeating them on restart.
        saved_calls = (
            self.namespace.folder("chat_calls")
            if get_model_limits(chain.chat_model).max_tasks
            else None
        )
        answers_df = chain.answer(
            input_df, self.index.open(), saved_calls=saved_calls
        ).selectExpr(
            "question_id",
            "question",
            "answer",
            "sources",
            "top_path",
            "top_chunk_no",
            "top_score",
            "contains(context, nullif(expected_phrase, '')) AS phrase_found",
            "chain",
            "error",
        )
        self.namespace.save(answers_df, self.answers_table, replace=True)

    def record(self) -> None:
        key_columns = {
            "experiment": lit(self.settings.experiment),
            "run": lit(self.settings.run),
        }
        metrics_df = self.namespace.table(self.answers_table).selectExpr(
            "count(*) AS n_questions",
            "count(error) AS n_errors",
            "avg(int(phrase_found)) AS phrase_rate",
        )
        record_df = metrics_df.withColumns(
            {
                **key_columns,
                "settings": lit(json.dumps(self.describe(), ensure_ascii=False)),
            }
        )
        self.namespace.upsert(record_df, RECORDS_TABLE, record_df.select(*key_columns))

    def describe(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict, with models replaced by their IDs."""
        chain = self.settings.chain
        model_ids = {
            "embedder": chain.embedder.model_id,
            "chat_model": chain.chat_model.model_id,
        }
        return {
            **vars(self.settings),
            "chain": {**vars(chain), **model_ids, "tie_order": list(chain.tie_order)},
        }

    def _note(self, n_finished: int) -> None:
        self._progress.note(settings=self.describe(), n_finished=n_finished)
