"""Wallet components and fund tracing against plain-Python graph searches."""

from __future__ import annotations

from collections import defaultdict, deque

from stablelens.operators import graph as gr
from stablelens.plans import jobs

ZERO = "0x" + "0" * 40


def _real(a):
    return a is not None and a != ZERO


def _tracked_pairs(spark, folder):
    tracked = jobs.tracked_transfers(spark, folder)
    return [(r["from_address"], r["to_address"]) for r in tracked.select("from_address", "to_address").collect()]


def test_components_are_the_smallest_reachable_address(spark, odd_dir):
    pairs = _tracked_pairs(spark, odd_dir)
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        for w in (a, b):
            if _real(w):
                find(w)
        if _real(a) and _real(b):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for w in parent:
        members[find(w)].append(w)
    expected = {w: min(ws) for ws in members.values() for w in ws}

    got = {r["wallet_address"]: r["component_id"] for r in jobs.wallet_flow_components(spark, odd_dir).collect()}
    assert got == expected
    wallets = {r[0] for r in jobs.wallet_activity(spark, odd_dir).select("wallet_address").distinct().collect()}
    assert set(got) == wallets


def test_fund_trace_is_a_breadth_first_search(spark, odd_dir):
    pairs = _tracked_pairs(spark, odd_dir)
    out = defaultdict(set)
    for a, b in pairs:
        if _real(a) and _real(b) and a != b:
            out[a].add(b)
    seeds = [r["wallet_address"] for r in jobs.wallets_to_review(spark, odd_dir).collect()]
    hops = {s: 0 for s in seeds}
    queue = deque(seeds)
    while queue:
        w = queue.popleft()
        if hops[w] == 3:
            continue
        for n in out[w]:
            if n not in hops:
                hops[n] = hops[w] + 1
                queue.append(n)
    got = {r["wallet_address"]: r["hops"] for r in jobs.fund_trace_hops(spark, odd_dir).collect()}
    assert got == hops


def test_self_transfers_make_their_own_component(spark):
    rows = [("0xb", "0xb", "h1"), ("0xa", "0xc", "h2"), ("0xc", "0xd", "h3"), (ZERO, "0xe", "h4"), ("0xf", None, "h5")]
    tracked = spark.createDataFrame(rows, "from_address string, to_address string, transaction_hash string")
    got = {r[0]: r[1] for r in gr.wallet_flow_components(tracked).collect()}
    assert got == {"0xb": "0xb", "0xa": "0xa", "0xc": "0xa", "0xd": "0xa", "0xe": "0xe", "0xf": "0xf"}


def test_hot_keys_take_the_broadcast_path_with_the_same_result(spark, odd_dir):
    tracked = jobs.tracked_transfers(spark, odd_dir)
    review = jobs.wallets_to_review(spark, odd_dir)
    plain = {tuple(r) for r in gr.wallet_flow_components(tracked).collect()}
    split = {tuple(r) for r in gr.wallet_flow_components(tracked, min_hot_rows=3).collect()}
    assert split == plain
    plain_hops = {tuple(r) for r in gr.fund_trace_hops(tracked, review).collect()}
    split_hops = {tuple(r) for r in gr.fund_trace_hops(tracked, review, min_hot_rows=2).collect()}
    assert split_hops == plain_hops


def test_lookup_join_splits_a_hot_key(spark):
    from stablelens.operators.common import hot_keys, lookup_join

    big = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 1), (None, 2), ("gone", 3)],
                                "k string, v bigint")
    lookup = spark.createDataFrame([("hot", "H"), ("cold", "C")], "key string, name string")
    for how in ("inner", "left"):
        split = sorted(((r["k"], r["v"], r["name"]) for r in lookup_join(big, "k", lookup, "key", hot_keys(big, "k", 10), how).collect()),
                       key=str)
        joined = big.join(lookup, big["k"] == lookup["key"], how)
        plain = sorted(((r["k"], r["v"], r["name"]) for r in joined.collect()), key=str)
        assert split == plain
