"""The operations summary and the analyst brief rendered from it.

The summary is one row of doubles, structs and arrays built from one-row
aggregates of the (coerced) marts; nothing is collected to the driver. The
brief adds a JSON context document and a Markdown text, both rendered by Spark
expressions. No language model is called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stablelens.operators.rankings import wallets_to_review
from stablelens.operators.reporting import (
    PRIOR_ROWS,
    MartSet,
    _kpi,
    _newest_rows,
    latest_day_highlights,
)

NETWORK_FIELDS = (
    "transaction_count", "avg_prior_7d_transaction_count", "transaction_delta_vs_prior_7d",
    "gas_paid_eth", "avg_prior_7d_gas_paid_eth", "gas_delta_vs_prior_7d",
)
SHARE_FIELDS = (
    "share_of_network_transactions", "avg_prior_7d_share_of_network_transactions", "share_delta_vs_prior_7d",
    "stablecoin_transaction_count", "stablecoin_quantity_transferred",
)

ANALYST_QUESTIONS = (
    "Which asset moved the day's volume, and is the move larger than its recent range?",
    "Do the mints and burns line up with the issuer's announced supply changes?",
    "Are the wallets listed for review exchanges or contracts, and is their flow expected?",
)


def ops_summary(marts: MartSet, wallet_order: str = "absolute") -> DataFrame:
    """One-row summary of coerced marts: latest day, KPIs, asset highlights and wallets to review.

    Network figures come from the newest network row even when it is later
    than ``latest_day``, which follows the share mart. Each part is a handful of
    rows (the newest eight of a daily mart, one row per asset, five wallets);
    they are unioned and folded into the summary by one aggregate.
    """
    net = _newest_rows(marts.network, {"tx": F.col("transaction_count"), "gas": F.col("total_gas_paid_eth")},
                       PRIOR_ROWS).select(F.col("row").alias("_net"))
    share = _newest_rows(marts.share, {
        "share": F.col("share_of_network_transactions"),
        "stx": F.col("stablecoin_transaction_count"),
        "qty": F.col("stablecoin_quantity_transferred"),
    }, PRIOR_ROWS).select(F.col("row").alias("_share"))
    assets = latest_day_highlights(marts.flows, marts.share, marts.network).select(F.struct(
        "asset_symbol", "issuer", "quantity_transferred", "net_issuance", "active_wallet_count"
    ).alias("_asset"))
    review = wallets_to_review(marts.wallets, wallet_order).coalesce(1)
    wallets = review.select(F.struct(
        F.monotonically_increasing_id().alias("_rank"), "asset_symbol", "wallet_address", "issuer", "net_flow",
        "transaction_count",
    ).alias("_wallet"))

    parts = net.unionByName(share, allowMissingColumns=True).unionByName(assets, allowMissingColumns=True) \
        .unionByName(wallets, allowMissingColumns=True)
    packed = parts.agg(
        F.sort_array(F.collect_list("_net"), asc=False).alias("net_rows"),
        F.sort_array(F.collect_list("_share"), asc=False).alias("share_rows"),
        F.sort_array(F.collect_list("_asset")).alias("asset_highlights"),
        F.sort_array(F.collect_list("_wallet")).alias("_wallets"),
    )

    tx, tx_prior = _kpi(F.col("net_rows"), "tx", PRIOR_ROWS)
    gas, gas_prior = _kpi(F.col("net_rows"), "gas", PRIOR_ROWS)
    sh, sh_prior = _kpi(F.col("share_rows"), "share", PRIOR_ROWS)
    stx, _ = _kpi(F.col("share_rows"), "stx", PRIOR_ROWS)
    qty, _ = _kpi(F.col("share_rows"), "qty", PRIOR_ROWS)
    top_wallets = F.transform("_wallets", lambda w: F.struct(
        w["asset_symbol"].alias("asset_symbol"), w["wallet_address"].alias("wallet_address"),
        w["issuer"].alias("issuer"), w["net_flow"].alias("net_flow"),
        w["transaction_count"].alias("transaction_count"),
    ))
    return packed.select(
        F.coalesce(F.get("share_rows", 0)["block_date"], F.get("net_rows", 0)["block_date"]).alias("latest_day"),
        tx.alias("transaction_count"), tx_prior.alias("avg_prior_7d_transaction_count"),
        (tx - tx_prior).alias("transaction_delta_vs_prior_7d"),
        gas.alias("gas_paid_eth"), gas_prior.alias("avg_prior_7d_gas_paid_eth"),
        (gas - gas_prior).alias("gas_delta_vs_prior_7d"),
        sh.alias("share_of_network_transactions"), sh_prior.alias("avg_prior_7d_share_of_network_transactions"),
        (sh - sh_prior).alias("share_delta_vs_prior_7d"),
        stx.alias("stablecoin_transaction_count"), qty.alias("stablecoin_quantity_transferred"),
        "asset_highlights", top_wallets.alias("top_wallets"),
    )


def _fmt(value: Column, places: int) -> Column:
    return F.format_number(F.coalesce(value, F.lit(0.0)), places)


def _text(value: Column) -> Column:
    return F.coalesce(value, F.lit("n/a"))


def brief_markdown(summary: DataFrame) -> Column:
    """Markdown brief of an :func:`ops_summary` row."""
    asset_lines = F.transform("asset_highlights", lambda a: F.concat(
        F.lit("- "), _text(a["asset_symbol"]), F.lit(" ("), _text(a["issuer"]), F.lit("): volume "),
        _fmt(a["quantity_transferred"], 2), F.lit(", net issuance "), _fmt(a["net_issuance"], 2),
        F.lit(", active wallets "), _fmt(a["active_wallet_count"].cast("double"), 0),
    ))
    wallet_lines = F.transform("top_wallets", lambda w: F.concat(
        F.lit("- "), _text(w["asset_symbol"]), F.lit(" "), _text(w["wallet_address"]), F.lit(" ("),
        _text(w["issuer"]), F.lit("): net flow "), _fmt(w["net_flow"], 2), F.lit(" over "),
        _fmt(w["transaction_count"].cast("double"), 0), F.lit(" transactions"),
    ))
    questions = F.array(*[F.lit(f"{i}. {q}") for i, q in enumerate(ANALYST_QUESTIONS, start=1)])
    none = F.array(F.lit("- none"))

    def lines(arr: Column) -> Column:
        return F.array_join(F.when(F.size(arr) > 0, arr).otherwise(none), "\n")

    return F.concat_ws(
        "\n",
        F.lit("# Stablecoin operations brief"),
        F.lit(""),
        F.concat(F.lit("Latest day: "), F.coalesce(F.date_format("latest_day", "yyyy-MM-dd"), F.lit("n/a"))),
        F.lit(""),
        F.lit("## Network"),
        F.concat(F.lit("- Transactions: "), _fmt(F.col("transaction_count"), 0), F.lit(" (prior 7-row mean "),
                 _fmt(F.col("avg_prior_7d_transaction_count"), 0), F.lit(", change "),
                 _fmt(F.col("transaction_delta_vs_prior_7d"), 2), F.lit(")")),
        F.concat(F.lit("- Fees paid (ETH): "), _fmt(F.col("gas_paid_eth"), 4), F.lit(" (prior 7-row mean "),
                 _fmt(F.col("avg_prior_7d_gas_paid_eth"), 4), F.lit(", change "),
                 _fmt(F.col("gas_delta_vs_prior_7d"), 4), F.lit(")")),
        F.lit(""),
        F.lit("## Stablecoin share of network transactions"),
        F.concat(F.lit("- Share: "), _fmt(F.col("share_of_network_transactions"), 4), F.lit(" (prior 7-row mean "),
                 _fmt(F.col("avg_prior_7d_share_of_network_transactions"), 4), F.lit(", change "),
                 _fmt(F.col("share_delta_vs_prior_7d"), 4), F.lit(")")),
        F.concat(F.lit("- Stablecoin transactions: "), _fmt(F.col("stablecoin_transaction_count"), 0)),
        F.concat(F.lit("- Stablecoin volume: "), _fmt(F.col("stablecoin_quantity_transferred"), 2)),
        F.lit(""),
        F.lit("## Assets on the latest day"),
        lines(asset_lines),
        F.lit(""),
        F.lit("## Wallets to review"),
        lines(wallet_lines),
        F.lit(""),
        F.lit("## Questions for the analyst"),
        F.array_join(questions, "\n"),
    )


def brief_json(summary: DataFrame) -> Column:
    """JSON context document of an :func:`ops_summary` row; NULL is written as null."""
    doc = F.struct(
        F.date_format("latest_day", "yyyy-MM-dd").alias("latest_day"),
        F.struct(*NETWORK_FIELDS).alias("network"),
        F.struct(*SHARE_FIELDS).alias("stablecoin_network_share"),
        F.col("asset_highlights"),
        F.col("top_wallets"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


def ops_brief(summary: DataFrame) -> DataFrame:
    """``(latest_day, json, markdown)`` for an :func:`ops_summary` row."""
    return summary.select("latest_day", brief_json(summary).alias("json"), brief_markdown(summary).alias("markdown"))
