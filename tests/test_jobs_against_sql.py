"""Check each job that has a reference SQL query against it, on typical and edge-case tables."""

import pytest

from mailgauge.plans import (
    counts,
    counts_sql,
    estimates,
    estimates_sql,
    graphs,
    graphs_sql,
    ingest,
    ingest_sql,
    parsing,
    parsing_sql,
    people,
    people_sql,
    quality,
    quality_sql,
    replies,
    replies_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    threads,
    threads_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_matches_sql

JOBS = {
    reports.generate_mail_report: reports_sql.MAIL_REPORT,
    reports.generate_word_rule_report: reports_sql.WORD_RULE_REPORT,
    reports.generate_count_report: reports_sql.COUNT_REPORT_LINES,
    reports.generate_reply_report: reports_sql.REPLY_REPORT_LINES,
    ingest.ingest_mail_files: ingest_sql.INGESTED_MESSAGES,
    ingest.compact_messages: ingest_sql.COMPACTED_MESSAGES,
    parsing.extract_headers: parsing_sql.HEADERS,
    parsing.extract_sender: parsing_sql.SENDERS,
    parsing.extract_recipients: parsing_sql.RECIPIENTS,
    parsing.extract_sent_time: parsing_sql.SENT_TIMES,
    parsing.extract_subject: parsing_sql.SUBJECTS,
    parsing.structural_defects: parsing_sql.STRUCTURAL_DEFECTS,
    counts.daily_counts: counts_sql.DAILY_COUNTS,
    counts.daily_counts_in_zone: counts_sql.DAILY_COUNTS_IN_ZONE,
    counts.daily_count_trends: counts_sql.DAILY_COUNT_TRENDS,
    counts.top_direct_and_broadcast: counts_sql.TOP_DIRECT_AND_BROADCAST,
    counts.monthly_leaders: counts_sql.MONTHLY_LEADERS,
    counts.direct_counts: counts_sql.DIRECT_COUNTS,
    counts.broadcast_counts: counts_sql.BROADCAST_COUNTS,
    counts.corpus_totals: counts_sql.CORPUS_TOTALS,
    counts.deliveries: counts_sql.DELIVERIES,
    counts.split_by_audience: counts_sql.SPLIT_BY_AUDIENCE,
    counts.sql_views: counts_sql.SENDER_TOTALS,
    quality.list_defects: quality_sql.DEFECT_ROWS,
    quality.get_defect_sample: quality_sql.DEFECT_SAMPLE,
    quality.find_defective_messages: quality_sql.DEFECTIVE_MESSAGES,
    quality.compute_defect_rates_by_folder: quality_sql.DEFECT_RATES_BY_FOLDER,
    quality.find_duplicate_messages: quality_sql.DUPLICATE_MESSAGES,
    quality.find_redundant_files: quality_sql.REDUNDANT_FILES,
    quality.shifted_copies: quality_sql.TIME_SHIFTED_DUPLICATES,
    replies.reply_candidates: replies_sql.REPLY_CANDIDATES,
    replies.replies_turn: replies_sql.REPLIES_TURN,
    replies.replies_first: replies_sql.REPLIES_FIRST,
    replies.replies_words: replies_sql.REPLIES_WORDS,
    replies.find_fastest_replies_by_turn: replies_sql.FASTEST_REPLIES_TURN,
    replies.find_fastest_replies_by_first_response: replies_sql.FASTEST_REPLIES_FIRST,
    replies.find_fastest_replies_by_words: replies_sql.FASTEST_REPLIES_WORDS,
    replies.build_reply_records: replies_sql.REPLY_RECORDS,
    replies.compute_reply_rule_agreement: replies_sql.REPLY_RULE_AGREEMENT,
    replies.replies_without_limit: replies_sql.REPLIES_WITHOUT_LIMIT,
    replies.compute_reply_lag_histogram: replies_sql.REPLY_LAG_HISTOGRAM,
    replies.compute_response_times_by_person: replies_sql.RESPONSE_TIMES_BY_PERSON,
    replies.count_unanswered_direct_mail: replies_sql.UNANSWERED_DIRECT_MAIL,
    replies.compute_broadcast_response_rates: replies_sql.BROADCAST_RESPONSE_RATES,
    replies.compute_reply_speed_by_category: replies_sql.REPLY_SPEED_BY_CATEGORY,
    threads.extract_subject_keys: threads_sql.SUBJECT_KEYS,
    threads.summarize_threads: threads_sql.THREAD_SUMMARY,
    threads.sessionize_threads: threads_sql.THREAD_SESSIONS,
    threads.sample_threads: threads_sql.SAMPLE_THREADS,
    people.compute_person_activity: people_sql.PERSON_ACTIVITY,
    people.compute_pair_traffic: people_sql.PAIR_TRAFFIC,
    people.compute_domain_traffic: people_sql.DOMAIN_TRAFFIC,
    people.compute_weekday_hour_activity: people_sql.WEEKDAY_HOUR_ACTIVITY,
    people.find_frequent_recipient_groups: people_sql.FREQUENT_RECIPIENT_GROUPS,
    people.find_similar_correspondents: people_sql.SIMILAR_CORRESPONDENTS,
    text.count_words: text_sql.WORD_COUNTS,
    text.find_top_words: text_sql.TOP_WORDS,
    upkeep.incremental_ingest: upkeep_sql.LOADED_MESSAGES,
    upkeep.merge_revisions: upkeep_sql.MERGED_MESSAGES,
    upkeep.refresh_daily_counts: upkeep_sql.CHANGED_DAILY_COUNTS,
    upkeep.refresh_replies: upkeep_sql.CHANGED_REPLIES,
    streams.stream_ingest_mail: streams_sql.LANDED_MESSAGES,
    streams.stream_apply_revisions: streams_sql.REVISED_MESSAGES,
    streams.stream_daily_counts: streams_sql.DAILY_COUNTS,
    streams.stream_leaders: streams_sql.LEADERS,
    streams.stream_broadcast_bursts: streams_sql.BROADCAST_BURSTS,
    streams.stream_defect_monitor: streams_sql.FEED_HEALTH,
    streams.stream_reply_candidates: streams_sql.REPLY_CANDIDATES,
    streams.stream_replies_by_turn: streams_sql.TURN_REPLIES,
    streams.stream_unanswered_mail: streams_sql.UNANSWERED_MAIL,
    streams.stream_thread_sessions: streams_sql.THREAD_SESSIONS,
    graphs.reply_trees: graphs_sql.REPLY_TREES,
    graphs.contact_components: graphs_sql.CONTACT_COMPONENTS,
    graphs.address_rank: graphs_sql.ADDRESS_RANK,
    graphs.earliest_reach: graphs_sql.EARLIEST_REACH,
    estimates.approx_common_threads: estimates_sql.COMMON_THREADS,
}

SKEW_AWARE_JOBS = [
    reports.generate_reply_report,
    replies.reply_candidates,
    replies.replies_turn,
    replies.replies_first,
    replies.replies_words,
    replies.replies_without_limit,
    replies.count_unanswered_direct_mail,
    threads.sessionize_threads,
    graphs.reply_trees,
    upkeep.refresh_replies,
]

# Jobs that must return rows even for empty input, or that iterate until their input is exhausted.
JOBS_WITH_AN_EMPTY_CASE = [
    reports.generate_mail_report,
    counts.corpus_totals,
    people.compute_domain_traffic,
    people.compute_weekday_hour_activity,
    replies.compute_reply_lag_histogram,
    graphs.reply_trees,
    graphs.contact_components,
    graphs.address_rank,
    graphs.earliest_reach,
    streams.stream_unanswered_mail,
]


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_typical_tables(spark, small_tables, job):
    assert_matches_sql(job(spark, small_tables), JOBS[job], small_tables)


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_edge_case_tables(spark, awkward_tables, job):
    assert_matches_sql(job(spark, awkward_tables), JOBS[job], awkward_tables)


@pytest.mark.usefixtures("crowded")
@pytest.mark.parametrize("job", SKEW_AWARE_JOBS)
def test_matches_sql_on_edge_case_tables_with_skew_handling(spark, awkward_tables, job):
    assert_matches_sql(job(spark, awkward_tables), JOBS[job], awkward_tables)


@pytest.mark.parametrize("job", JOBS_WITH_AN_EMPTY_CASE)
def test_matches_sql_on_empty_tables(spark, empty_tables, job):
    assert_matches_sql(job(spark, empty_tables), JOBS[job], empty_tables)
