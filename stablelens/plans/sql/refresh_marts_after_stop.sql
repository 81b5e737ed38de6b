-- Reads the tables that marts.sql defines.
SELECT 'daily_network_activity' AS mart_name, count(*) AS row_count FROM daily_network_activity
UNION ALL SELECT 'daily_asset_flows', count(*) FROM daily_asset_flows
UNION ALL SELECT 'wallet_activity', count(*) FROM wallet_activity
UNION ALL SELECT 'daily_network_share', count(*) FROM daily_network_share
