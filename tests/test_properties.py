"""Laws the jobs obey: order independence, idempotence, warm starts, merges."""

import pytest
from pyspark.sql import functions as F

from crawlindex import schemas
from crawlindex.operators import clean, index, merge, rank
from crawlindex.plans import indexing
from crawlindex.plans.pages import PageTable
from crawlindex.plans.profiles import CODED
from crawlindex.sources import tables
from tests import compare, golden


def _rows(df):
    return sorted(
        (tuple(compare.normalize(r[i], f.dataType) for i, f in enumerate(df.schema.fields)) for r in df.collect()),
        key=repr,
    )


def test_cleaning_ignores_order_and_partitioning(spark, sf01):
    crawl = tables.scan_crawl(spark, f"{sf01}/webpage.parquet")
    shuffled = crawl.repartition(5).orderBy(F.rand(7))
    assert _rows(clean.clean_pages(crawl)) == _rows(clean.clean_pages(shuffled))


def test_cleaning_twice_gives_the_same_table(spark, sf01):
    crawl = tables.scan_crawl(spark, f"{sf01}/webpage.parquet")
    assert _rows(clean.clean_pages(crawl)) == _rows(clean.clean_pages(crawl))


def _ranks(df):
    return {r.url: r.rank for r in df.collect()}


def _close(a, b):
    assert set(a) == set(b)
    for k in a:
        if a[k] is None or b[k] is None:
            assert a[k] is b[k], k
        else:
            assert a[k] == pytest.approx(b[k], rel=1e-9), k


@pytest.mark.parametrize("rule,first", [(rank.CODED, 4), (rank.DOCUMENTED, 4)])
def test_rounds_split_by_a_warm_start(spark, sf01, tmp_folder, rule, first):
    pages = clean.clean_pages(tables.scan_crawl(spark, f"{sf01}/webpage.parquet")).withColumn(
        "rank", F.lit(None).cast("double")
    )
    whole = _ranks(rank.pagerank(pages, rule, store=f"{tmp_folder}/whole"))
    head_rule = rank.RankRule(rule.iterations - (rule.iterations - first), rule.damping, rule.floor, rule.initial)
    head = rank.pagerank(pages, head_rule, store=f"{tmp_folder}/head")
    stored = pages.drop("rank").join(head, "url", "full_outer").withColumn(
        "out_degree", F.coalesce("out_degree", F.lit(0))
    )
    tail_rule = rank.RankRule(rule.iterations - first, rule.damping, rule.floor, rule.initial)
    tail = _ranks(rank.pagerank(stored, tail_rule, store=f"{tmp_folder}/tail"))
    _close(whole, tail)


def test_stopped_run_resumes_from_last_stored_round(spark, tmp_folder):
    pages = clean.clean_pages(golden.crawl(spark)).withColumn("rank", F.lit(None).cast("double"))
    fresh = _ranks(rank.pagerank(pages, rank.CODED, store=f"{tmp_folder}/fresh"))
    store = f"{tmp_folder}/resumed"
    rank.pagerank(pages, rank.RankRule(iterations=4), store=store)
    assert rank.RoundStore(spark, store).last(9) == 4
    _close(fresh, _ranks(rank.pagerank(pages, rank.CODED, store=store)))
    _close(fresh, golden.CODED_9)


def test_rounds_of_another_crawl_or_rule_are_not_reused(spark, tmp_folder):
    pages = clean.clean_pages(golden.crawl(spark)).withColumn("rank", F.lit(None).cast("double"))
    changed = pages.where("url <> 'nowhere'").withColumn("outlinks", F.map_filter("outlinks", lambda k, _: k > "h"))
    store = f"{tmp_folder}/shared"
    for i, (graph, rule) in enumerate([(pages, rank.CODED), (changed, rank.CODED), (pages, rank.DOCUMENTED), (pages, rank.CODED)]):
        fresh = _ranks(rank.pagerank(graph, rule, store=f"{tmp_folder}/fresh-{i}"))
        _close(fresh, _ranks(rank.pagerank(graph, rule, store=store)))


def test_stopped_run_resumes_with_another_shuffle_width(spark, tmp_folder):
    pages = clean.clean_pages(golden.crawl(spark)).withColumn("rank", F.lit(None).cast("double"))
    rank.pagerank(pages, rank.RankRule(iterations=3), store=tmp_folder)
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        rounds = rank.RoundStore(spark, tmp_folder)
        rounds.open_run(pages, rank.CODED)
        assert rounds.last(9) == 3
        _close(golden.CODED_9, _ranks(rank.pagerank(pages, rank.CODED, store=tmp_folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)


def test_documented_ranks_sum_to_node_count_without_dead_ends(spark, tmp_folder):
    # Made-up cycle with a chord: every page links somewhere, so no rank mass is lost.
    rows = [
        ("k1", "p", 2, "P", "", {"q": "", "r": ""}, {}, golden.T0),
        ("k2", "q", 2, "Q", "", {"r": ""}, {}, golden.T0),
        ("k3", "r", 2, "R", "", {"p": ""}, {}, golden.T0),
    ]
    pages = clean.clean_pages(spark.createDataFrame(rows, schemas.CRAWL)).withColumn(
        "rank", F.lit(None).cast("double")
    )
    ranks = _ranks(rank.pagerank(pages, rank.DOCUMENTED, store=tmp_folder))
    assert sum(ranks.values()) == pytest.approx(3.0, rel=1e-12)


def test_merging_a_table_with_its_own_pages_changes_nothing(spark, tmp_folder):
    folders = indexing.RunFolders(tmp_folder)
    indexing.crawl_to_index(golden.crawl(spark), CODED, folders)
    table = PageTable(spark, folders.pages).read()
    cleaned = clean.clean_pages(golden.crawl(spark))
    assert _rows(merge.merge_pages(table, cleaned)) == _rows(table.select(*schemas.PAGE.fieldNames()))


def test_merging_an_index_with_itself_changes_nothing(spark, sf01):
    postings = index.build_index(tables.scan_pages(spark, f"{sf01}/page_state.parquet"))
    assert _rows(merge.merge_index(postings, postings)) == _rows(postings)


def test_fresh_index_lists_each_url_once(spark, tmp_folder, sf01):
    crawl = tables.scan_crawl(spark, f"{sf01}/webpage.parquet")
    postings = indexing.crawl_to_index(crawl, CODED, indexing.RunFolders(tmp_folder))
    assert postings.count() == postings.select("url").distinct().count()
