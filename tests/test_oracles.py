"""Each job compared with DuckDB SQL stating its result, over the stored tables."""

import os

import pytest

from crawlindex import jobs
from crawlindex.operators import (
    clean_sql,
    crawl_sql,
    graph_sql,
    index_sql,
    keywords_sql,
    rank_sql,
    reports_sql,
)
from crawlindex.plans import indexing_sql
from crawlindex.sources import cells_sql, tables_sql
from tests import compare
from tests.conftest import data_root

ROW_JOBS = [
    (jobs.scan_crawl, tables_sql.SCAN_CRAWL_SQL),
    (jobs.scan_pages, tables_sql.SCAN_PAGES_SQL),
    (jobs.latest_crawl_versions, crawl_sql.LATEST_CRAWL_VERSIONS_SQL),
    (jobs.filter_fetched, crawl_sql.FILTER_FETCHED_SQL),
    (jobs.default_text, crawl_sql.DEFAULT_TEXT_SQL),
    (jobs.rekey_by_url, crawl_sql.REKEY_BY_URL_SQL),
    (jobs.outlink_list, crawl_sql.OUTLINK_LIST_SQL),
    (jobs.inlink_list, crawl_sql.INLINK_LIST_SQL),
    (jobs.out_degree, crawl_sql.OUT_DEGREE_SQL),
    (jobs.in_degree, crawl_sql.IN_DEGREE_SQL),
    (jobs.dedup_by_url, crawl_sql.DEDUP_BY_URL_SQL),
    (jobs.clean_pages, clean_sql.CLEAN_PAGES_SQL),
    (jobs.link_graph_edges, graph_sql.LINK_GRAPH_EDGES_SQL),
    (jobs.stub_targets, graph_sql.STUB_TARGETS_SQL),
    (jobs.link_graph_summary, graph_sql.LINK_GRAPH_SUMMARY_SQL),
    (jobs.inlink_audit, graph_sql.INLINK_AUDIT_SQL),
    (jobs.rebuild_inlinks, graph_sql.REBUILD_INLINKS_SQL),
    (jobs.keyword_candidates, keywords_sql.KEYWORD_CANDIDATES_SQL),
    (jobs.first_inlink, keywords_sql.FIRST_INLINK_SQL),
    (jobs.concat_keyword, keywords_sql.CONCAT_KEYWORD_SQL),
    (jobs.upsert_keywords, keywords_sql.UPSERT_KEYWORDS_SQL),
    (jobs.first_keyword_per_url, keywords_sql.FIRST_KEYWORD_PER_URL_SQL),
    (jobs.filter_indexable, index_sql.FILTER_INDEXABLE_SQL),
    (jobs.project_postings, index_sql.PROJECT_POSTINGS_SQL),
    (jobs.trim_keyword, index_sql.TRIM_KEYWORD_SQL),
    (jobs.drop_blank_keywords, index_sql.DROP_BLANK_KEYWORDS_SQL),
    (jobs.build_index, index_sql.BUILD_INDEX_SQL),
    (jobs.sort_index, index_sql.SORT_INDEX_SQL),
    (jobs.format_postings_coded, index_sql.FORMAT_POSTINGS_CODED_SQL),
    (jobs.format_postings_documented, index_sql.FORMAT_POSTINGS_DOCUMENTED_SQL),
    (jobs.group_postings, index_sql.GROUP_POSTINGS_SQL),
    (jobs.seed_ranks, rank_sql.SEED_RANKS_SQL),
    (jobs.rank_share, rank_sql.RANK_SHARE_SQL),
    (jobs.link_contributions, rank_sql.LINK_CONTRIBUTIONS_SQL),
    (jobs.sum_contributions, rank_sql.SUM_CONTRIBUTIONS_SQL),
    (jobs.damp_ranks, rank_sql.DAMP_RANKS_SQL),
    (jobs.attach_ranks, rank_sql.ATTACH_RANKS_SQL),
    (jobs.pagerank_step, rank_sql.PAGERANK_STEP_SQL),
    (jobs.extract_keywords_coded, keywords_sql.EXTRACT_KEYWORDS_CODED_SQL),
    (jobs.extract_keywords_documented, keywords_sql.EXTRACT_KEYWORDS_DOCUMENTED_SQL),
    (jobs.enrich_pages, indexing_sql.ENRICH_PAGES_SQL),
    (jobs.refresh_pages, indexing_sql.REFRESH_PAGES_SQL),
    (jobs.encode_crawl_cells, cells_sql.ENCODE_CRAWL_CELLS_SQL),
]

RANKED_JOBS = [
    (jobs.pagerank_coded, rank_sql.PAGERANK_CODED_SQL),
    (jobs.pagerank_documented, rank_sql.PAGERANK_DOCUMENTED_SQL),
    (jobs.pagerank_trace, rank_sql.PAGERANK_TRACE_SQL),
    (jobs.pagerank_warm_start, rank_sql.PAGERANK_WARM_START_SQL),
    (jobs.top_ranked_pages, rank_sql.TOP_RANKED_PAGES_SQL),
    (jobs.rank_convergence, rank_sql.RANK_CONVERGENCE_SQL),
    (jobs.crawl_to_index_coded, indexing_sql.CRAWL_TO_INDEX_CODED_SQL),
    (jobs.crawl_to_index_documented, indexing_sql.CRAWL_TO_INDEX_DOCUMENTED_SQL),
    (jobs.index_keyword_stats, indexing_sql.INDEX_KEYWORD_STATS_SQL),
    (jobs.keyword_search_topk, indexing_sql.KEYWORD_SEARCH_TOPK_SQL),
    (jobs.keyword_search_prefix, indexing_sql.KEYWORD_SEARCH_PREFIX_SQL),
    (jobs.unanswered_lookups, indexing_sql.UNANSWERED_LOOKUPS_SQL),
    (jobs.word_index, indexing_sql.WORD_INDEX_SQL),
    (jobs.word_search, indexing_sql.WORD_SEARCH_SQL),
    (jobs.refetch_list, reports_sql.REFETCH_LIST_SQL),
    (jobs.site_report, reports_sql.SITE_REPORT_SQL),
    (jobs.unindexed_pages, reports_sql.UNINDEXED_PAGES_SQL),
    (jobs.refresh_index, indexing_sql.REFRESH_INDEX_SQL),
    (jobs.refresh_all, indexing_sql.REFRESH_ALL_SQL),
    (jobs.stale_postings, indexing_sql.STALE_POSTINGS_SQL),
]


def _folders(names):
    return [os.path.join(data_root(), n) for n in names if os.path.isdir(os.path.join(data_root(), n))]


@pytest.mark.parametrize("folder", _folders(["sf0.01", "odd"]))
@pytest.mark.parametrize("job,sql", ROW_JOBS, ids=[j.__name__ for j, _ in ROW_JOBS])
def test_row_jobs_match_sql(spark, folder, job, sql):
    assert compare.differences(job(spark, folder), compare.duck(folder), sql) == []


@pytest.mark.parametrize("folder", _folders(["sf0.001"]))
@pytest.mark.parametrize("job,sql", RANKED_JOBS, ids=[j.__name__ for j, _ in RANKED_JOBS])
def test_ranked_jobs_match_sql(spark, folder, job, sql):
    assert compare.differences(job(spark, folder), compare.duck(folder), sql) == []
