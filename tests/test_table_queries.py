"""Every table query against its expected-result SQL (DuckDB over the same tables).

Run on the odd tables (nulls, repeated rows, repeated keys) and on the
smallest scale factor.
"""

import pytest

from linewise.plans import record_queries as r
from linewise.plans import text_queries as t
from linewise.streaming import queries as s
from tests.duck import assert_same

CASES = {
    "tokenize_words": (t.tokenize_words, t.TOKENS_SQL),
    "pair_with_one": (t.pair_with_one, t.CASED_PAIRS_SQL),
    "pair_lower_with_one": (t.pair_lower_with_one, t.FOLDED_PAIRS_SQL),
    "format_counts": (t.format_counts, t.CASED_COUNT_LINES_SQL),
    "sum_per_key": (t.sum_per_key, t.FOLDED_TOTALS_SQL),
    "word_counts_per_file": (t.word_counts_per_file, t.FOLDED_COUNTS_PER_FILE_SQL),
    "line_counts_per_file": (t.line_counts_per_file, t.LINE_PROFILE_PER_FILE_SQL),
    "token_totals_per_file": (t.token_totals_per_file, t.TOKEN_TOTALS_PER_FILE_SQL),
    "case_variant_words": (t.case_variant_words, t.CASE_VARIANTS_SQL),
    "word_ranking": (t.word_ranking, t.WORD_RANKS_SQL),
    "file_keywords": (t.file_keywords, t.FILE_KEYWORDS_SQL),
    "frequent_phrases": (t.frequent_phrases, t.FREQUENT_PHRASES_SQL),
    "search_files": (t.search_files, t.FILE_SEARCH_SQL),
    "trending_words": (t.trending_words, t.TRENDING_WORDS_SQL),
    "spelling_suggestions": (t.spelling_suggestions, t.SPELLING_SUGGESTIONS_SQL),
    "compact_word_counts": (t.compact_word_counts, t.MERGED_DAILY_COUNTS_SQL),
    "wordcount_per_landing_day": (t.wordcount_per_landing_day, t.FOLDED_COUNTS_PER_LANDING_DAY_SQL),
    "flag_listed_tokens": (t.flag_listed_tokens, t.FLAGGED_TOKENS_SQL),
    "listed_word_counts": (t.listed_word_counts, t.LISTED_WORD_COUNTS_SQL),
    "wordcount_without_listed": (t.wordcount_without_listed, t.UNLISTED_COUNT_LINES_SQL),
    "load_text_lines_checked": (t.load_text_lines_checked, t.CHECKED_CLEAN_LINES_SQL),
    "wordcount_incremental_upsert": (t.wordcount_incremental_upsert, t.FOLDED_COUNTS_SQL),
    "write_text_shards": (t.write_text_shards, t.LINES_WITHOUT_CR_SQL),
    "write_text_framed": (t.write_text_framed, t.FRAMED_LINES_SQL),
    "write_sidecar": (t.write_sidecar, t.SIDECAR_LINES_SQL),
    "create_seed_message": (t.create_seed_message, t.SEED_MESSAGE_SQL),
    "folded_word_counts": (t.folded_word_counts, t.FOLDED_COUNT_LINES_SQL),
    "create_range": (r.create_range, r.RANGE_SQL),
    "create_mixed_collection": (r.create_mixed_collection, r.MIXED_COLLECTION_SQL),
    "union_all": (r.union_all, r.UNION_ORIGINS_SQL),
    "union_typed": (r.union_typed, r.TYPED_UNION_SQL),
    "union_audit_counts": (r.union_audit_counts, r.TYPE_COUNTS_SQL),
    "reshuffle": (r.reshuffle, r.ALL_ELEMENTS_SQL),
    "flat_map_rows": (r.flat_map_rows, r.TAB_FIELDS_SQL),
    "collect_batches": (r.collect_batches, r.BATCHES_SQL),
    "batch_sums": (r.batch_sums, r.BATCH_SUMS_SQL),
    "audit_elements": (r.audit_elements, r.AUDIT_LINES_SQL),
    "merge_mixed_logged": (r.merge_mixed_logged, r.MERGED_LOGGED_SQL),
    "route_tagged": (r.route_tagged, r.PARITY_ROUTES_SQL),
    "route_exclusive": (r.route_exclusive, r.EXCLUSIVE_ROUTES_SQL),
    "route_overlapping_logged": (r.route_overlapping_logged, r.PARITY_ROUTES_SQL),
    "route_exclusive_logged": (r.route_exclusive_logged, r.EXCLUSIVE_PARITY_ROUTES_SQL),
    "route_write_by_tag": (r.route_write_by_tag, r.PARITY_ROUTES_SQL),
    "route_by_value_type": (r.route_by_value_type, r.TYPE_ROUTE_COUNTS_SQL),
    "route_write_by_type": (r.route_write_by_type, r.TYPE_ROUTES_WRITTEN_SQL),
    "routed_sums": (r.routed_sums, r.ROUTED_SUMS_SQL),
    "element_sums_per_collection": (r.element_sums_per_collection, r.COLLECTION_SUMS_SQL),
    "bundle_buffers": (r.bundle_buffers, r.ALL_ELEMENTS_SQL),
    "lifecycle_buffers": (r.lifecycle_buffers, r.ALL_ELEMENTS_SQL),
    "feed_side_lookup": (r.feed_side_lookup, r.SIDE_VALUES_SQL),
    "feed_silences": (r.feed_silences, r.SILENCES_SQL),
    "stream_wordcount": (s.stream_wordcount, t.FOLDED_COUNTS_SQL),
    "stream_word_counts_upsert": (s.stream_word_counts_upsert, t.FOLDED_COUNTS_SQL),
    "stream_line_counts_per_file": (s.stream_line_counts_per_file, s.LINE_AND_TOKEN_COUNTS_SQL),
    "stream_hourly_totals": (s.stream_hourly_totals, s.HOURLY_TOTALS_SQL),
    "stream_land_feed": (s.stream_land_feed, s.LANDED_FEED_SQL),
    "stream_first_answers": (s.stream_first_answers, s.FIRST_ANSWERS_SQL),
    "stream_element_sums": (s.stream_element_sums, s.SOURCE_SUMS_SQL),
    "stream_union": (s.stream_union, s.FEED_AUDIT_SQL),
    "stream_route": (s.stream_route, s.FEED_ROUTES_SQL),
    "stream_route_write": (s.stream_route_write, s.FEED_ROUTES_WRITTEN_SQL),
    "stream_batches": (s.stream_batches, s.ALL_FEED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_tables(spark, small_dir, name):
    query, sql = CASES[name]
    assert_same(query(spark, small_dir), small_dir, sql)
