"""Check that every job expressible in SQL returns exactly the same rows as its reference query."""

import pytest

from quire.plans import (
    answers,
    answers_sql,
    chunks,
    chunks_sql,
    evaluations,
    evaluations_sql,
    indexes,
    indexes_sql,
    request_log,
    request_log_sql,
    searches,
    searches_sql,
    streams,
    streams_sql,
    word_files,
    word_files_sql,
)
from tests.support import assert_matches_sql, check_table_sets

SQL_BY_JOB = {
    word_files.scan_word_folder: word_files_sql.WORD_FILE_LISTING,
    chunks.save_chunk_table: chunks_sql.SAVED_CHUNKS,
    chunks.clean_text: chunks_sql.CLEANED_TEXTS,
    chunks.chunk_fixed: chunks_sql.FIXED_CHUNKS,
    chunks.chunk_sentences: chunks_sql.SENTENCE_CHUNKS,
    chunks.chunk_by_separators: chunks_sql.SEPARATOR_CHUNKS,
    chunks.chunk_by_tokens: chunks_sql.TOKEN_CHUNKS,
    chunks.chunk_by_topic_shift: chunks_sql.TOPIC_CHUNKS,
    chunks.audit_chunk_table: chunks_sql.CHUNK_AUDIT,
    chunks.build_chunk_history: chunks_sql.CHUNK_HISTORY,
    chunks.merge_chunk_changes: chunks_sql.MERGED_CHUNKS,
    indexes.sync_vector_index: indexes_sql.INDEX_SYNC_REPORT,
    indexes.embed_chunks: indexes_sql.CHUNK_VECTORS,
    indexes.index_given_vectors: indexes_sql.INDEXED_VECTORS,
    indexes.refine_index_centroids: indexes_sql.REFINED_CENTROIDS,
    indexes.compact_vector_index: indexes_sql.COMPACTED_INDEX,
    indexes.roll_back_index: indexes_sql.ROLLBACK_REPORT,
    indexes.migrate_embedding_model: indexes_sql.MODEL_COMPARISON,
    searches.search_exact: searches_sql.NEAREST_CHUNKS,
    searches.search_with_filters: searches_sql.FILTERED_HITS,
    searches.search_probed_lists: searches_sql.PROBED_HITS,
    searches.search_plain_documents: searches_sql.BEST_PASSAGES,
    searches.search_above_threshold: searches_sql.CLOSE_CHUNKS,
    searches.search_top_documents: searches_sql.BEST_DOCUMENTS,
    searches.search_diverse: searches_sql.DIVERSE_HITS,
    searches.measure_probe_recall: searches_sql.PROBE_RECALL,
    answers.answer_questions: answers_sql.ANSWERS,
    answers.replay_logged_requests: answers_sql.REPLAYED_ANSWERS,
    answers.assemble_contexts: answers_sql.CONTEXTS,
    answers.widen_hits_with_neighbors: answers_sql.PASSAGES,
    answers.render_prompts: answers_sql.PROMPTS,
    answers.resume_failed_replies: answers_sql.COMPLETED_REPLIES,
    streams.serve_request_stream: streams_sql.SERVED_ANSWERS,
    streams.serve_promoted_chain: streams_sql.PROMOTED_ANSWERS,
    streams.stream_index_sync: streams_sql.SYNCED_INDEX,
    streams.stream_endpoint_traffic: streams_sql.HOURLY_TRAFFIC,
    streams.stream_user_visits: streams_sql.USER_VISITS,
    evaluations.evaluate_retrieval_runs: evaluations_sql.RETRIEVAL_METRICS,
    evaluations.find_stale_replies: evaluations_sql.STALE_REPLIES,
    evaluations.evaluate_document_level: evaluations_sql.DOCUMENT_METRICS,
    evaluations.evaluate_graded_ranking: evaluations_sql.GRADED_METRICS,
    evaluations.check_reply_grounding: evaluations_sql.REPLY_GROUNDING,
    evaluations.compare_runs_to_baseline: evaluations_sql.BASELINE_COMPARISON,
    evaluations.promote_best_runs: evaluations_sql.BEST_RUNS,
    evaluations.compare_chunk_sizes: evaluations_sql.CHUNK_SIZE_METRICS,
    evaluations.measure_assessor_agreement: evaluations_sql.ASSESSOR_AGREEMENT,
    evaluations.pool_hits_for_judging: evaluations_sql.JUDGING_POOL,
    evaluations.report_chunk_retrieval: evaluations_sql.CHUNK_RETRIEVAL_COUNTS,
    request_log.parse_chat_requests: request_log_sql.QUESTION_TABLE,
    request_log.expand_follow_up_questions: request_log_sql.SEARCH_TEXTS,
    request_log.audit_folder_access: request_log_sql.ACCESS_VIOLATIONS,
    request_log.find_content_gaps: request_log_sql.CONTENT_GAPS,
    request_log.measure_question_drift: request_log_sql.QUESTION_DRIFT,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(table_sets, job):
    check_table_sets(
        table_sets,
        lambda spark, tables: assert_matches_sql(
            job(spark, tables), SQL_BY_JOB[job], tables
        ),
    )
