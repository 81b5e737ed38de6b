-- Reads the tables that marts.sql defines.
SELECT s.*, n.transaction_count, n.total_gas_paid_eth
FROM daily_network_share s LEFT JOIN daily_network_activity n ON s.block_date = n.block_date
ORDER BY s.block_date
