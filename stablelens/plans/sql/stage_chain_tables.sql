-- Reads the tables that marts.sql defines.
SELECT 'staged_blocks' AS table_name, count(*) AS row_count FROM staged_blocks
UNION ALL SELECT 'staged_transactions', count(*) FROM staged_transactions
UNION ALL SELECT 'staged_receipts', count(*) FROM staged_receipts
UNION ALL SELECT 'staged_transfers', count(*) FROM staged_transfers
UNION ALL SELECT 'staged_accounts', count(*) FROM staged_accounts
UNION ALL SELECT 'staged_assets', count(*) FROM staged_assets
