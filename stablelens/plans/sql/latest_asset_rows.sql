-- Reads the tables that marts.sql defines.
SELECT * FROM daily_asset_flows
WHERE asset_symbol = 'HLD'
ORDER BY block_date DESC, asset_name ASC NULLS LAST, issuer ASC NULLS LAST
LIMIT 20
