"""Stored summaries, circles, influence and level shifts against plain versions over the same rows."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations, permutations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stablelens.functions.amounts import ZERO_ADDRESS
from stablelens.operators.circles import round_trips
from stablelens.operators.influence import wallet_influence
from stablelens.operators.levels import SHORTEST, best_division
from stablelens.operators.summaries import daily_wallet_sets, transfer_size_percentiles, wallet_reach, wallets_reached
from stablelens.plans import history

UNREAL = (None, ZERO_ADDRESS)


@pytest.fixture(scope="module")
def ledger(spark, medium_dir):
    return history._ledger(spark, medium_dir)


@pytest.fixture(scope="module")
def active(spark, medium_dir):
    """``(date, symbol) -> wallets``, exactly."""
    found = defaultdict(set)
    for r in history._all_tracked(spark, medium_dir).where("block_date IS NOT NULL").collect():
        found[r["block_date"], r["asset_symbol"]] |= {r["from_address"], r["to_address"]} - set(UNREAL)
    return found


def test_stored_sets_answer_any_scope(spark, medium_dir, active):
    sets = history._stored(daily_wallet_sets(history._all_tracked(spark, medium_dir)), "wallet_sets_test").cache()
    rng, symbols = Random(3), sorted({s for _, s in active})
    for _ in range(20):
        first = dt.date(2024, 3, 1) + dt.timedelta(days=rng.randrange(40))
        last, chosen = first + dt.timedelta(days=rng.randrange(20)), rng.sample(symbols, rng.randint(1, len(symbols)))
        exact = len(set().union(*(w for (day, s), w in active.items() if first <= day <= last and s in chosen)))
        found = wallets_reached(sets, F.lit(first), F.lit(last), chosen).first()["wallets"]
        assert abs(found - exact) <= 0.05 * exact


def test_reach_of_every_span(spark, medium_dir, active):
    rows = {tuple(r[:3]): tuple(r[3:]) for r in history.wallet_reach(spark, medium_dir).collect()}
    days, symbols = sorted({d for d, _ in active}), sorted({s for _, s in active})
    wanted = {}
    for last in days:
        for span in (1, 7, 30):
            used = {s: set().union(*(active.get((last - dt.timedelta(days=i), s), set()) for i in range(span))) for s in symbols}
            for s in symbols:
                others = set().union(*(w for t, w in used.items() if t != s))
                if used[s]:
                    wanted[last, span, s] = (len(used[s]), len(used[s] & others), len(used[s] | others))
    assert rows.keys() == wanted.keys()
    for key, (own, shared, every) in wanted.items():
        found = rows[key]
        assert abs(found[0] - own) <= 0.05 * own and abs(found[1] - shared) <= 0.05 * every and abs(found[2] - every) <= 0.05 * every


def test_percentiles_stay_within_their_rank(spark, medium_dir, ledger):
    amounts = defaultdict(list)
    for r in ledger.where("block_timestamp IS NOT NULL").collect():
        day = r["block_timestamp"].date()
        for period, start in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            amounts[r["asset_name"], period, start].append(float(r["amount"]))
    rows = history.transfer_size_percentiles(spark, medium_dir).collect()
    assert {tuple(r[:3]) for r in rows} == amounts.keys()
    for r in rows:
        values = sorted(amounts[tuple(r[:3])])
        assert r["transfer_count"] == len(values)
        for name, percent in (("p50", 50), ("p90", 90), ("p99", 99)):
            assert bisect_right(values, r[name]) >= (percent - 0.5) / 100 * len(values)
            assert bisect_left(values, r[name]) <= (percent + 0.5) / 100 * len(values)


def test_sketches_of_many_amounts_merge_within_the_bound(spark):
    days = spark.range(300_000).select(F.lit("A").alias("asset_name"), F.timestamp_seconds(1709251200 + (F.col("id") % 30) * 86400).alias("block_timestamp"),
                                       (F.col("id") * 7919 % 300_000).alias("amount"))
    from stablelens.operators.summaries import daily_transfer_sizes

    month = transfer_size_percentiles(daily_transfer_sizes(days)).where("period = 'month'").first()
    assert month["transfer_count"] == 300_000
    assert [month[p] / 300_000 for p in ("p50", "p90", "p99")] == pytest.approx([0.5, 0.9, 0.99], abs=0.005)


def expected_circles(rows) -> dict:
    paid = defaultdict(list)
    for r in rows:
        a, b = r["from_address"], r["to_address"]
        if a not in UNREAL and b not in UNREAL and a != b and r["amount"] > 0 and r["block_timestamp"]:
            paid[r["asset_name"], a, b].append((r["block_timestamp"], float(r["amount"])))
    found, out = {}, defaultdict(set)
    for asset, a, b in paid:
        out[asset, a].add(b)
    for asset, a, b in paid:
        for c in out[asset, b] - {a}:
            if a not in out[asset, c]:
                continue
            at = dt.datetime.min
            for pair in ((a, b), (b, c), (c, a)):
                at = min((t for t, _ in paid[asset, *pair] if t >= at), default=None)
                if at is None:
                    break
            if at:
                found[asset, a, b, c] = (at, min(sum(x for _, x in paid[asset, *pair]) for pair in ((a, b), (b, c), (c, a))))
    return found


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_circles_equal_a_search_of_all_triples(spark, request, data):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found_ledger = history._ledger(spark, request.getfixturevalue(data))
    found = {tuple(r[:4]): (r[4], pytest.approx(r[5])) for r in round_trips(found_ledger).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == expected_circles(found_ledger.collect()) and found


def test_influence_equals_the_dense_solution(ledger):
    weights, names = defaultdict(float), set()
    for r in ledger.collect():
        a, b = r["from_address"], r["to_address"]
        names |= {a, b} - set(UNREAL)
        if a not in UNREAL and b not in UNREAL and a != b:
            weights[a, b] += float(r["amount"])
    place = {name: i for i, name in enumerate(sorted(names))}
    n, moves = len(place), np.zeros((len(place), len(place)))
    for (a, b), w in weights.items():
        moves[place[b], place[a]] = w
    totals = moves.sum(axis=0)
    moves = np.where(totals > 0, moves / np.where(totals > 0, totals, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    found = {r["wallet_address"]: r["score"] for r in wallet_influence(ledger).collect()}
    assert found.keys() == place.keys() and sum(found.values()) == pytest.approx(1)
    assert all(abs(found[name] - exact[i]) <= 1e-3 * exact[i] for name, i in place.items())


def test_influence_takes_no_more_rounds_for_more_wallets(spark):
    # Made-up payments among four wallets, then the same among the four of each of 500 groups.
    paid = spark.createDataFrame([("a", "b", 1), ("a", "c", 2), ("b", "c", 1), ("c", "a", 3), ("c", "d", 1)], "payer string, payee string, amount int")
    written, scores = [], []
    for groups, min_hot_rows in ((1, 100_000), (500, 100_000), (1, 1)):
        copies = paid.crossJoin(spark.range(groups)).select(
            F.concat("payer", "id").alias("from_address"), F.concat("payee", "id").alias("to_address"), F.col("amount").cast("decimal(38,18)").alias("amount"))
        before = len(saved_tables(spark))
        found = wallet_influence(copies, min_hot_rows=min_hot_rows).collect()
        written.append(len(saved_tables(spark)) - before)
        scores.append({r["wallet_address"]: r["score"] * groups for r in found})
    assert written[0] == written[1]
    assert len(scores[1]) == 2000 and all(score == pytest.approx(scores[0][f"{name[0]}0"]) for name, score in scores[1].items())
    assert scores[2] == pytest.approx(scores[0])


def saved_tables(spark) -> list[Path]:
    return list(Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*"))


def cost(values, starts) -> float:
    parts = np.split(np.asarray(values, dtype=float), starts[1:])
    each = np.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
    return sum(((p - p.mean()) ** 2).sum() + each for p in parts)


def test_divisions_equal_an_exhaustive_search():
    rng = np.random.default_rng(5)
    for n in (13, 14, 20, 27, 30):
        for shift in (0, 3, 10):
            values = np.round(rng.normal(size=n) + shift * (np.arange(n) >= n // 2), 3)
            possible = [[0, *c] for k in range(n // SHORTEST) for c in combinations(range(SHORTEST, n - SHORTEST + 1), k)
                        if all(b - a >= SHORTEST for a, b in zip((0, *c), (*c, n)))]
            assert cost(values, best_division(values)) == pytest.approx(min(cost(values, s) for s in possible))


def test_a_level_series_is_one_stretch_and_a_clean_step_two():
    assert best_division(np.full(50, 0.1)) == [0]
    assert best_division(np.repeat([1e9, 3e9], 20) + np.tile([0, 1e6], 20)) == [0, 20]
    # All orders of equal parts cost the same, so the division doesn't depend on rounding.
    assert {tuple(best_division(np.repeat(p, 7))) for p in permutations([1.0, 2.0, 4.0])} == {(0, 7, 14)}


def test_jobs_of_level_shifts_cover_every_day(spark, medium_dir):
    rows = history.flow_level_shifts(spark, medium_dir).collect()
    for name in {(r["asset_name"], r["metric"]) for r in rows}:
        parts = sorted((r for r in rows if (r["asset_name"], r["metric"]) == name), key=lambda r: r["start_date"])
        assert parts[0]["level_change"] is None
        assert [r["level_change"] for r in parts[1:]] == pytest.approx([b["level"] - a["level"] for a, b in zip(parts, parts[1:])])


def test_empty_tables(spark, ledger):
    nothing = ledger.limit(0)
    assert round_trips(nothing).collect() == wallet_influence(nothing).collect() == []
    assert wallet_reach(spark.createDataFrame([], "block_date date, asset_symbol string, wallets binary")).collect() == []
