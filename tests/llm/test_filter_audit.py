"""Filter audits against running every order of filters one by one."""

from itertools import permutations

import pytest

from crawlindex.llm.filter_audit import FILTERS, audit_filters, shapley_values
from tests.llm.rows import prose

LABELS = "doc_id long, quality int, toxic int"


def _fails(rows, doc_id, text):
    text = text or ""
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    key = 2**63 - 1 if doc_id is None else doc_id
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": any((t or "") == text and (2**63 - 1 if i is None else i) < key for i, t, _ in rows),
    }


def _by_running(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    fails = [_fails(rows, i, t) for i, t, _ in rows]
    out, shares = {}, {}
    for part in {p or "" for _, _, p in rows}:
        mine = [n for n, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations(FILTERS):
            left = set(mine)
            for step, f in enumerate(order, 1):
                gone = {n for n in left if fails[n][f]}
                failing = {n for n in mine if fails[n][f]}
                only = sum(not any(fails[n][g] for g in FILTERS if g != f) for n in failing)
                lost = [sum(rows[n][0] in ids for n in gone) for ids in (good, toxic)]
                left -= gone
                out[part, "".join(order), step] = [len(left), len(gone), len(failing - gone), only, *lost]
                shares[part, f] = shares.get((part, f), 0) + len(gone)
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_running_all_orders(spark):
    long = prose(1, 150)
    texts = [
        None, "", " \t\n", "", "a b a b", long, long, long.upper(), long + " #", "x " * 120, "X " * 120, "X " * 120,
        "é" * 30 + "ABC", "É" * 30, "A\x1cB " * 101, prose(2, 99), prose(3, 100), "50 % of | all", "\x85 " * 100, long,
    ]
    rows = [(i, t, ("en", "de", None, "")[i % 4]) for i, t in enumerate(texts)]
    rows += [(5, long, "en"), (None, "only here", "de"), (None, "", "fr")]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 18, 2)] + [(4, 1, None), (4, 0, 1), (99, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as failed", "2 as part", "3 as good")
    found = audit_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == _by_running(rows, labels)
    assert len(found) == len({r.part for r in found}) * 600


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], LABELS)).collect() == []


@pytest.mark.parametrize("n", [1, 2, 3, 6])
def test_shares_are_means_over_orders(n):
    removed = [0] + [(s * 2654435761 >> 7) % 1000 for s in range(1, 2**n)]
    sums = [0] * n
    orders = list(permutations(range(n)))
    for order in orders:
        seen = 0
        for i in order:
            sums[i] += removed[seen | 1 << i] - removed[seen]
            seen |= 1 << i
    assert [x * len(orders) for x in shapley_values(removed, n)] == sums
