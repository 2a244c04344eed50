"""A ten-row crawl with hand-computed results; URLs are shortened to letters.

The rows are made up for the tests: they cover a duplicate URL, a page nobody
links to, a self-link, an uncrawled target, null and blank titles, a tab in a
title, a '' inlink key and inlinks that disagree with the real links.
"""

import datetime as dt

from crawlindex import schemas

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

ROWS = [
    ("r01", "a", 2, "Alpha", "ca", {"b": "bee", "c": ""}, {"c": "home"}),
    ("r02", "b", 2, "Same", None, {"c": "see", "x": "ext"}, {"d": "buzz", "a": "bee"}),
    ("r03", "c", 2, "Same", "cc", {"a": "home"}, {"a": "", "b": "see"}),
    ("r04", "d", 2, "Delta", "cd", {"b": "buzz", "e": "eee", "f": "eff", "h": "aitch"}, {}),
    ("r05", "e", 2, None, "ce", None, {"d": "eee"}),
    ("r06", "f", 2, "\t Self", "网页", {"f": "me"}, {"d": "eff", "f": "me"}),
    ("r07", "g", 1, "Ghost", "cg", {"a": "boo"}, {}),
    ("r08", "h", 2, " ", "ch", {}, {"": ""}),
    ("r09", "a", 2, "Copy", "dup", {"e": "dup"}, {}),
    ("r10", "z", None, "Zed", "cz", {}, {}),
]

CODED_1 = {"a": 0.85, "b": 0.6375, "c": 0.85, "d": None, "e": 0.2125, "f": 1.0625,
           "h": 0.2125, "x": 0.425}
CODED_2 = {"a": 0.7225, "b": 0.57375, "c": 0.6321875, "d": None, "e": 0.2125,
           "f": 1.115625, "h": 0.2125, "x": 0.2709375}
CODED_9 = {"a": 0.230720384, "b": 0.320463216, "c": 0.250040982, "d": None, "e": 0.2125,
           "f": 1.320159606, "h": 0.2125, "x": 0.142077766}
DOCUMENTED_10 = {"a": 0.735932479, "b": 0.498568411, "c": 0.680872882, "d": 0.15,
                 "e": 0.181875, "f": 1.2125, "h": 0.181875, "x": 0.364179471}

CODED_KEYWORDS = {"a": "Alphac", "b": "Samea", "c": "Samea", "f": "\t Selfd", "h": " "}
DOCUMENTED_KEYWORDS = {"a": "Alpha,home", "b": "Same,bee", "c": "Same,see",
                       "f": "\t Self,eff", "h": " "}

CODED_INDEX = {("Alphac", "a"), ("Samea", "b"), ("Samea", "c"), ("Selfd", "f")}
DOCUMENTED_INDEX = {("Alpha,home", "a"), ("Same,bee", "b"), ("Same,see", "c"),
                    ("Self,eff", "f")}


def crawl(spark):
    rows = [r + (T0,) for r in ROWS]
    return spark.createDataFrame(rows, schemas.CRAWL)
