-- Reads the tables that marts.sql defines.
SELECT * FROM daily_asset_flows
ORDER BY block_date DESC, asset_symbol ASC, asset_name ASC, issuer ASC NULLS FIRST
