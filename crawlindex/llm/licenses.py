"""Find licence texts in documents by diagonal voting over word k-grams.

Templates are cut into word bigrams with their positions.  Every bigram of every
document joins them by hash; a hit votes for the diagonal, the difference of the
two positions.  Diagonals that lie within a few words of each other are merged, so a few
inserted or missing words do not break a match.  A merged span is hardly longer than the
template and holds its words in order, and it counts if enough of the template lies in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Short names that count wherever their words stand consecutively: label to phrase.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

#: Short notices, also word for word: label to text.  Where several begin, the longest counts.
NOTICES = {
    "cc-by": "cc by",
    "cc-by-nc": "cc by nc",
    "cc-by-nc-nd": "cc by nc nd",
    "cc-by-nc-sa": "cc by nc sa",
    "cc-by-nd": "cc by nd",
    "cc-by-sa": "cc by sa",
}

#: Opening sentences and later passages of common licences: label to text.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "apache-2.0-grant": "each contributor hereby grants to you a perpetual worldwide non exclusive no charge"
    " royalty free irrevocable copyright license to reproduce prepare derivative works of",
    "apache-2.0-warranty": "unless required by applicable law or agreed to in writing software distributed under the"
    " license is distributed on an as is basis without warranties or conditions of any kind",
    "bsd": "redistribution and use in source and binary forms with or without modification"
    " are permitted provided that the following conditions are met",
    "bsd-conditions": "redistributions of source code must retain the above copyright notice this list of conditions"
    " and the following disclaimer",
    "bsd-warranty": "this software is provided by the copyright holders and contributors as is and any express or"
    " implied warranties",
    "cc-by": "this work is licensed under a creative commons attribution",
    "cc-terms": "by exercising the licensed rights defined below you accept and agree to be bound by the terms and"
    " conditions of this creative commons",
    "gpl-2.0-scope": "activities other than copying distribution and modification are not covered by this license"
    " they are outside its scope",
    "gpl-3.0-permissions": "you may make run and propagate covered works that you do not convey without conditions"
    " so long as your license otherwise remains in force",
    "gpl-notice": "you can redistribute it and or modify it under the terms of the gnu general public license",
    "isc": "permission to use copy modify and or distribute this software for any purpose"
    " with or without fee is hereby granted",
    "gpl-warranty": "this program is distributed in the hope that it will be useful but without any warranty",
    "isc-warranty": "the software is provided as is and the author disclaims all warranties with regard to this software",
    "mit-conditions": "the above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not"
    " limited to the warranties of merchantability",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-2.0-copy": "if a copy of the mpl was not distributed with this file you can obtain one at",
}

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _template_grams(spark: SparkSession, templates: dict[str, str], exact: bool, notice: bool = False) -> DataFrame:
    rows = []
    for label, text in templates.items():
        words = text.split()
        grams = len(words) - 1
        rows += [(label, exact, notice, i, grams, *words[i : i + 2]) for i in range(grams)]
    table = spark.createDataFrame(
        rows, "label string, exact boolean, notice boolean, place int, grams int, first string, second string"
    )
    return table.select("label", "exact", "notice", "place", "grams", F.xxhash64("first", "second").alias("gram"))


def find_licenses(docs: DataFrame, *, min_share: float = 0.6, max_shift: int = 4) -> DataFrame:
    """Licence labels of every document, with the spans that support them.

    Returns ``doc_id, n_words, n_phrases, first_word, last_word, phrase_labels,
    labels, score, spans``.  Phrases and notices must stand word for word;
    only phrases are counted and placed.  Template labels
    need ``min_share`` of the template's bigrams within ``max_shift`` diagonals: no more words
    may be inserted or missing in all.  ``score`` is the best such share, 1 for a phrase or notice and 0
    without a match.  A null text is empty and has no words.  Rows repeated with
    one ``doc_id`` return a row each; other columns are not read.
    """
    spark = docs.sparkSession
    grams = _template_grams(spark, PHRASES, True).union(_template_grams(spark, TEMPLATES, False))
    grams = grams.union(_template_grams(spark, NOTICES, True, notice=True))
    words = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), F.lit(0)).alias("words"),
    )
    # One pass over the text: position -1 carries the word count, all others a bigram.
    pairs = F.zip_with(
        F.col("words"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b)
    )
    placed = words.select(
        "doc_id", "row", F.posexplode(F.concat(F.array(F.size("words").cast("long")), pairs)).alias("at", "gram")
    )
    hits = (
        placed.join(F.broadcast(grams), (placed["gram"] == grams["gram"]) & (F.col("at") > 0), "left")
        .where("at = 0 or label is not null")
        .select("doc_id", "row", "at", placed["gram"], "label", "exact", "notice", "place", "grams", (F.col("at") - 1 - F.col("place")).alias("diagonal"))
    )
    votes = hits.groupBy("doc_id", "row", "label", "exact", "notice", "grams", "diagonal").agg(
        F.max(F.when(F.col("at") == 0, F.col("gram"))).alias("n_words"),
        F.count("place").alias("hits"),
        F.collect_set("place").alias("places"),
    )
    # All diagonals from each one on that are close enough; phrases and notices stand on one.
    along = Window.partitionBy("row", "label", "exact").orderBy("diagonal")
    near = F.flatten(F.collect_list("places").over(along.rangeBetween(0, max_shift)))
    places = F.array_distinct(F.when(F.col("exact"), F.col("places")).otherwise(near))
    spans = votes.withColumn("share", F.size(places) / F.col("grams")).withColumnRenamed("diagonal", "start")
    # Of overlapping spans the best one counts.
    around = Window.partitionBy("row", "label", "exact").orderBy("start").rangeBetween(-max_shift, max_shift)
    merged = spans.withColumn("best", F.col("exact") | (F.col("share") == F.max("share").over(around)))
    whole = F.col("exact") & (F.col("share") == 1)
    longest = F.max(F.when(whole & F.col("notice"), F.col("grams"))).over(Window.partitionBy("row", "start"))
    merged = merged.withColumn("longest", longest)
    phrase = whole & ~F.col("notice")
    found = phrase | (whole & F.col("notice") & (F.col("grams") == F.col("longest"))) | (~F.col("exact") & F.col("best") & (F.col("share") >= min_share))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return merged.groupBy("doc_id", "row").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(phrase).alias("n_phrases"),
        F.min(F.when(phrase, F.col("start").cast("long"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start").cast("long"))).alias("last_word"),
        labels(phrase).alias("phrase_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(found, F.struct("label", "start", "share"))).alias("spans"),
    ).drop("row")


def license_scan(spark, folder: str) -> DataFrame:
    """Which licences does each document name or quote?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_licenses(docs).select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.col("phrase_labels").alias("base_labels"),
        "labels",
        "score",
    )
