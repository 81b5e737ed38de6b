-- Reads the tables that marts.sql defines.
SELECT block_date, asset_name, asset_symbol, coalesce(quantity_transferred, 0) AS quantity_transferred
FROM daily_asset_flows
ORDER BY block_date, asset_symbol, asset_name
