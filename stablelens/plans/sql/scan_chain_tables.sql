-- scan_chain_tables: stated in plain SQL over the raw tables.
SELECT 'blocks' AS table_name, count(*) AS row_count FROM blocks
UNION ALL SELECT 'transactions', count(*) FROM transactions
UNION ALL SELECT 'receipts', count(*) FROM receipts
UNION ALL SELECT 'token_transfers', count(*) FROM token_transfers
UNION ALL SELECT 'accounts', count(*) FROM accounts
