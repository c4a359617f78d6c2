"""Customer clusters against a brute-force union-find over the same rows."""

import re

from ledgerlens.functions import graph
from ledgerlens.operators.identity import customer_duplicate_clusters
from ledgerlens.sources.bank import Bank, read_bank


def brute_force(rows):
    parent = {cid: cid for cid, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    seen = {}
    for cid, email, phone in rows:
        keys = []
        if email is not None:
            keys.append(("e", email.strip().lower()))
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 10:
                keys.append(("p", digits[-10:]))
        for key in keys:
            if key in seen:
                union(cid, seen[key])
            else:
                seen[key] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    out = set()
    for root, group in members.items():
        if len(group) > 1:
            for cid in group:
                out.add((cid, min(group), len(group)))
    return out


def _check(bank):
    rows = [tuple(r) for r in bank.customers.select("customer_id", "email", "phone").collect()]
    got = {tuple(r) for r in customer_duplicate_clusters(bank).collect()}
    assert got == brute_force(rows)


def test_clusters_match_union_find(spark, sf001):
    _check(read_bank(spark, sf001))


def test_clusters_on_odd_rows(spark, odd_dir):
    _check(read_bank(spark, odd_dir))


def test_chain_through_email_and_phone(spark, sf001):
    # Made-up contact details: 1-2 share an e-mail, 2-3 a phone, 3-4 an e-mail in
    # another case, 5 has a short phone and 6 a null e-mail.
    rows = [(1, "a@x.in ", None), (2, "A@X.IN", "+91 98765 43210"), (3, "c@x.in", "9876543210"),
            (4, "C@x.in", None), (5, None, "12345"), (6, None, "12345"), (7, None, None)]
    customers = spark.createDataFrame(rows, "customer_id bigint, email string, phone string")
    base = read_bank(spark, sf001)
    bank = Bank(**{**base.tables(), "customers": customers})
    got = {tuple(r) for r in customer_duplicate_clusters(bank).collect()}
    assert got == {(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4)}


def test_long_chain_is_one_cluster(spark, sf001):
    # Made-up e-mails and phones: customer i shares an e-mail or a phone with i + 1,
    # so the ids fall along one chain of 400.
    rows = [(i, f"p{i // 2}@x.in", f"98{(i + 1) // 2:08d}") for i in range(400)]
    customers = spark.createDataFrame(rows, "customer_id bigint, email string, phone string")
    base = read_bank(spark, sf001)
    bank = Bank(**{**base.tables(), "customers": customers})
    got = {tuple(r) for r in customer_duplicate_clusters(bank).collect()}
    assert got == {(i, 0, 400) for i in range(400)}


def test_records_linked_with_one_of_them_take_one_pass(spark, monkeypatch):
    passes, roots = [], graph._roots
    monkeypatch.setattr(graph, "_roots", lambda links: passes.append(1) or roots(links))
    links = spark.createDataFrame([(50, i) for i in range(100)], "src bigint, dst bigint")
    assert {tuple(r) for r in graph.connected_components(links).collect()} == {(i, 0) for i in range(100)}
    assert len(passes) == 1
