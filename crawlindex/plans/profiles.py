"""The two readings of the indexing rules.

``coded`` is the default: nine rounds without a floor, title + first inlink
URL as keyword, postings stored without a separator.  ``documented`` gives a
more conventional index: ten rounds with a 0.15 floor for every node,
title + ',' + first anchor text as keyword, postings separated by '##'.
"""

from __future__ import annotations

from dataclasses import dataclass

from crawlindex.operators import rank


@dataclass(frozen=True)
class Profile:
    name: str
    rank_rule: rank.RankRule
    keyword_style: str
    posting_separator: str


CODED = Profile("coded", rank.CODED, "coded", "")
DOCUMENTED = Profile("documented", rank.DOCUMENTED, "documented", "##")

PROFILES = {p.name: p for p in (CODED, DOCUMENTED)}
