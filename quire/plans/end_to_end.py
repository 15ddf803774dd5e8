"""The end-to-end pipeline from raw Word files to answers, as a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.plans.inputs import unpack_word_files
from quire.sources.storage import new_storage_path, unique_name
from quire.sources.tables import load_table
from quire.workflow import Settings, Workflow


def word_folder_to_answers(
    spark: SparkSession, data_dir: str, *, settings: Settings | None = None
) -> DataFrame:
    """Ingest and index the Word files, answer the evaluation questions from them, and record the run."""
    settings = settings or Settings(
        unpack_word_files(spark, data_dir),
        unique_name("quire"),
        schema_location=new_storage_path(spark, "schema"),
    )
    answers = Workflow(spark, settings).run(
        load_table(spark, data_dir, "eval_questions")
    )
    return answers.selectExpr(
        "question_id",
        "answer",
        "top_path",
        "top_chunk_no",
        "top_score",
        "size(sources) AS n_sources",
        "phrase_found",
    )
