-- Reads the tables that marts.sql defines.
SELECT block_date, transaction_count, active_senders, active_receivers, successful_transaction_count,
       total_gas_used, TRY_CAST(CASE WHEN fee_units < 0 THEN '-' ELSE '' END || CAST(abs(fee_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(fee_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS total_gas_paid_eth
FROM daily_transaction_stats
