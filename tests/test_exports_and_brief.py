"""CSV exports, their reload, and the analyst brief files."""

from __future__ import annotations

import csv
import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stablelens.operators import brief as br
from stablelens.operators import rankings as rk
from stablelens.plans import jobs
from stablelens.plans.build import build_marts, read_inputs, stage_inputs
from stablelens.sources import exports as ex


@pytest.fixture(scope="module")
def exported(spark, odd_dir):
    chain, registry = read_inputs(spark, odd_dir)
    marts = build_marts(stage_inputs(chain, registry, "2024-04-14"))
    folder = tempfile.mkdtemp(prefix="stablelens-exports-")
    counts = {r["file_name"]: r["row_count"] for r in ex.export_marts_csv(rk.mart_exports(marts), folder).collect()}
    return marts, folder, counts


def test_four_files_with_headers_in_export_order(spark, exported):
    marts, folder, counts = exported
    assert set(counts) == set(ex.EXPORT_FILES.values())
    with open(f"{folder}/stablecoin_daily_flows.csv", encoding="utf-8") as fh:
        rows = list(csv.DictReader(fh))
    assert len(rows) == counts["stablecoin_daily_flows.csv"] == marts.flows.count()
    expected = [(str(r["block_date"]), r["asset_symbol"]) for r in rk.export_flows(marts.flows).collect()]
    assert [(r["block_date"], r["asset_symbol"]) for r in rows] == expected
    amounts = [r["quantity_transferred"] for r in rows if r["quantity_transferred"]]
    assert amounts and not any("E" in a or "e" in a for a in amounts)
    assert all(len(a.split(".")[1]) == 18 for a in amounts)


def test_reload_coerces_text_like_the_dashboard(spark, exported):
    marts, folder, _ = exported
    flows = ex.coerce_text_marts(ex.read_mart_exports(spark, folder)).flows
    assert dict(flows.dtypes)["transfer_count"] == "bigint"
    assert dict(flows.dtypes)["quantity_transferred"] == "double"
    assert flows.where("transfer_count IS NULL OR quantity_transferred IS NULL").count() == 0
    wallets = ex.coerce_text_marts(ex.read_mart_exports(spark, folder)).wallets
    assert dict(wallets.dtypes)["is_contract"] == "boolean"


def test_text_keeps_its_spaces_and_a_new_export_replaces_the_old(spark, tmp_path):
    # Made-up names with spaces, a quote, a comma and a line break.
    path = str(tmp_path / "names.csv")
    ex.write_csv(spark.createDataFrame([("old",)], "name string"), path)
    names = ["  Coin ", 'a "b", c', "two\nlines"]
    ex.write_csv(spark.createDataFrame([(n,) for n in names], "name string"), path)
    with open(path, encoding="utf-8", newline="") as fh:
        assert sorted(r["name"] for r in csv.DictReader(fh)) == sorted(names)
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["names.csv"]


def test_reload_fails_when_a_file_is_missing(spark):
    with pytest.raises(Exception):
        ex.read_mart_exports(spark, tempfile.mkdtemp(prefix="stablelens-empty-")).flows.collect()


def test_coercion_of_odd_text(spark):
    # Made-up export text for the test: blanks, words and mixed-case flags.
    rows = [("2024-04-01", " 12 ", "1.5", "TRUE"), ("not a date", "", "abc", "1"), (None, "7.0", None, "no")]
    df = spark.createDataFrame(rows, "block_date string, transfer_count string, quantity_transferred string, "
                                     "is_contract string")
    got = ex.coerce_text_mart(df, ("transfer_count", "quantity_transferred")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2024, 4, 1), 12, 1.5, True), (None, 0, 0.0, True), (None, 7, 0.0, False)]


def test_brief_files_hold_the_summary(spark, odd_dir):
    summary = jobs.ops_summary(spark, odd_dir)
    row = br.ops_brief(summary).first()
    doc = json.loads(row["json"])
    assert set(doc) == {"latest_day", "network", "stablecoin_network_share", "asset_highlights", "top_wallets"}
    assert len(doc["network"]) == 6 and len(doc["stablecoin_network_share"]) == 5
    assert len(doc["top_wallets"]) == 5
    s = summary.first()
    assert doc["network"]["transaction_count"] == pytest.approx(s["transaction_count"])
    for heading in ("## Network", "## Stablecoin share", "## Assets", "## Wallets", "## Questions"):
        assert heading in row["markdown"]

    folder = Path(tempfile.mkdtemp(prefix="stablelens-brief-"))
    paths = ex.write_brief_pack(br.ops_brief(summary), str(folder))
    text = Path(paths.markdown_path).read_text(encoding="utf-8")
    assert text == row["markdown"] + "\n"
    assert json.loads(Path(paths.json_path).read_text(encoding="utf-8")) == doc


def test_json_keeps_nulls(spark, odd_dir):
    summary = jobs.ops_summary(spark, odd_dir).withColumn("latest_day", F.lit(None).cast("date"))
    doc = json.loads(br.ops_brief(summary).first()["json"])
    assert "latest_day" in doc and doc["latest_day"] is None


def test_summary_agrees_with_the_jobs_it_is_made_of(spark, odd_dir):
    s = jobs.ops_summary(spark, odd_dir).first()
    kpis = {r["kpi"]: r for r in jobs.latest_vs_prior_network(spark, odd_dir).collect()}
    assert s["transaction_count"] == pytest.approx(kpis["transaction_count"]["latest"])
    assert s["avg_prior_7d_transaction_count"] == pytest.approx(kpis["transaction_count"]["prior_avg"])
    assert s["gas_delta_vs_prior_7d"] == pytest.approx(kpis["total_gas_paid_eth"]["delta"])
    overview = {r["kpi"]: r for r in jobs.overview_kpis(spark, odd_dir).collect()}
    assert s["share_of_network_transactions"] == pytest.approx(overview["stablecoin_share"]["latest"])
    assert s["share_delta_vs_prior_7d"] == pytest.approx(overview["stablecoin_share"]["delta"])
    assert s["stablecoin_quantity_transferred"] == pytest.approx(overview["stablecoin_volume"]["latest"])
    share_days = [r[0] for r in jobs.daily_network_share(spark, odd_dir).select("block_date").collect()]
    assert s["latest_day"] == max(share_days)
    highlights = sorted((tuple(r) for r in jobs.latest_day_highlights(spark, odd_dir).collect()),
                        key=lambda r: (r[0], r[1] is not None, r[1]))
    assert [tuple(h) for h in s["asset_highlights"]] == highlights
    assert [tuple(w) for w in s["top_wallets"]] == [tuple(r) for r in jobs.wallets_to_review(spark, odd_dir).collect()]
