-- Reads the tables that marts.sql defines.
SELECT block_date, 'minted_quantity' AS metric, minted_quantity AS amount FROM daily_asset_flows WHERE asset_symbol = 'CVD'
UNION ALL
SELECT block_date, 'burned_quantity', burned_quantity FROM daily_asset_flows WHERE asset_symbol = 'CVD'
UNION ALL
SELECT block_date, 'net_issuance', net_issuance FROM daily_asset_flows WHERE asset_symbol = 'CVD'
