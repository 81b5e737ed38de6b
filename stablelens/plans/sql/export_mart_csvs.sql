-- Reads the tables that marts.sql defines.
SELECT 'daily_network_activity.csv' AS file_name, count(*) AS row_count FROM daily_network_activity
UNION ALL SELECT 'stablecoin_daily_flows.csv', count(*) FROM daily_asset_flows
UNION ALL SELECT 'stablecoin_network_share.csv', count(*) FROM daily_network_share
UNION ALL SELECT 'stablecoin_wallet_activity.csv', least(count(*), 100) FROM wallet_activity
