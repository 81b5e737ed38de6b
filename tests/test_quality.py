"""Data checks on small invented tables."""

from __future__ import annotations
from stablelens.sources import chain as ch


def test_registry_rows_with_unusable_decimals_are_set_aside(spark):
    # Made-up registry rows for the test.
    rows = [("A", "a", "erc20", "Eth", None, "0xA", 6), ("B", "b", "ERC20", "eth", "I", "0xb", 24),
            ("C", "c", "erc20", "eth", "I", "0xc", None), ("D", "d", "erc20", "eth", "I", "0xd", 0)]
    df = spark.createDataFrame(rows, "asset_name string, asset_symbol string, asset_type string, chain string, "
                                     "issuer string, contract_address string, decimals bigint")
    load = ch.load_asset_registry(df)
    assert sorted(r["asset_name"] for r in load.accepted.collect()) == ["A", "D"]
    assert sorted(r["asset_name"] for r in load.rejected.collect()) == ["B", "C"]
    assert load.accepted.where("asset_name = 'A'").first()["chain"] == "Eth"


def test_text_columns_delivered_as_numbers_are_read_as_text(spark, tmp_path):
    path = str(tmp_path / "blocks.parquet")
    spark.createDataFrame([(1, 25000000000)], "block_number bigint, base_fee_per_gas bigint") \
        .selectExpr("block_number", "timestamp'2024-04-01 00:00:00' AS block_timestamp", "base_fee_per_gas") \
        .write.parquet(path)
    blocks = ch.read_chain_table(spark, str(tmp_path), "blocks")
    assert dict(blocks.dtypes)["base_fee_per_gas"] == "string"
    assert blocks.first()["base_fee_per_gas"] == "25000000000"
