"""crawlindex: a web crawl turned into a ranked keyword index, on Spark.

Cleaning deduplicates crawled pages, ranking iterates over their link graph,
keywords come from titles and incoming links, and the inverted index maps each
keyword to its ranked pages.  Every stage is a DataFrame transformation over
Parquet tables; ``crawlindex.jobs`` runs them over a folder of input tables.
"""
