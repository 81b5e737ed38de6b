-- Reads the tables that marts.sql defines.
,
checks AS (
SELECT 'monitored_assets' AS table_name, 'contract_address' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE contract_address IS NULL) AS failures FROM monitored_assets
UNION ALL
SELECT 'monitored_assets', 'contract_address', 'unique', (SELECT count(*) FROM (SELECT contract_address FROM monitored_assets WHERE contract_address IS NOT NULL GROUP BY contract_address HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'monitored_assets' AS table_name, 'asset_symbol' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE asset_symbol IS NULL) AS failures FROM monitored_assets
UNION ALL
SELECT 'staged_assets' AS table_name, 'contract_address' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE contract_address IS NULL) AS failures FROM staged_assets
UNION ALL
SELECT 'staged_assets', 'contract_address', 'unique', (SELECT count(*) FROM (SELECT contract_address FROM staged_assets WHERE contract_address IS NOT NULL GROUP BY contract_address HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'staged_blocks' AS table_name, 'block_number' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE block_number IS NULL) AS failures FROM staged_blocks
UNION ALL
SELECT 'staged_blocks', 'block_number', 'unique', (SELECT count(*) FROM (SELECT block_number FROM staged_blocks WHERE block_number IS NOT NULL GROUP BY block_number HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'staged_transactions' AS table_name, 'transaction_hash' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE transaction_hash IS NULL) AS failures FROM staged_transactions
UNION ALL
SELECT 'staged_transactions', 'transaction_hash', 'unique', (SELECT count(*) FROM (SELECT transaction_hash FROM staged_transactions WHERE transaction_hash IS NOT NULL GROUP BY transaction_hash HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'staged_receipts' AS table_name, 'transaction_hash' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE transaction_hash IS NULL) AS failures FROM staged_receipts
UNION ALL
SELECT 'staged_receipts', 'transaction_hash', 'unique', (SELECT count(*) FROM (SELECT transaction_hash FROM staged_receipts WHERE transaction_hash IS NOT NULL GROUP BY transaction_hash HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'wallet_activity' AS table_name, 'wallet_address' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE wallet_address IS NULL) AS failures FROM wallet_activity
UNION ALL
SELECT 'wallet_activity' AS table_name, 'asset_symbol' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE asset_symbol IS NULL) AS failures FROM wallet_activity
UNION ALL
SELECT 'daily_network_activity' AS table_name, 'block_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE block_date IS NULL) AS failures FROM daily_network_activity
UNION ALL
SELECT 'daily_network_activity', 'block_date', 'unique', (SELECT count(*) FROM (SELECT block_date FROM daily_network_activity WHERE block_date IS NOT NULL GROUP BY block_date HAVING count(*) > 1)) FROM (SELECT 1)
UNION ALL
SELECT 'daily_asset_flows' AS table_name, 'block_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE block_date IS NULL) AS failures FROM daily_asset_flows
UNION ALL
SELECT 'daily_asset_flows' AS table_name, 'asset_symbol' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE asset_symbol IS NULL) AS failures FROM daily_asset_flows
UNION ALL
SELECT 'daily_network_share' AS table_name, 'block_date' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE block_date IS NULL) AS failures FROM daily_network_share
UNION ALL
SELECT 'daily_network_share', 'block_date', 'unique', (SELECT count(*) FROM (SELECT block_date FROM daily_network_share WHERE block_date IS NOT NULL GROUP BY block_date HAVING count(*) > 1)) FROM (SELECT 1)
)
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
