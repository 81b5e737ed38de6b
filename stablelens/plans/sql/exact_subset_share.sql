-- Reads the tables that marts.sql defines.
,
chosen AS (SELECT * FROM tracked_units WHERE asset_symbol IN ('CVD', 'HLD')),
chosen_wallets AS (
    SELECT block_date, count(DISTINCT wallet) AS stablecoin_active_wallet_count
    FROM (SELECT block_date, from_address AS wallet FROM chosen UNION ALL SELECT block_date, to_address FROM chosen)
    WHERE wallet IS NOT NULL AND wallet <> '0x0000000000000000000000000000000000000000'
    GROUP BY block_date
),
chosen_sums AS (
    SELECT block_date, count(*) AS stablecoin_transfer_count,
           count(DISTINCT transaction_hash) AS stablecoin_transaction_count, sum(units) AS volume_units
    FROM chosen GROUP BY block_date
)
SELECT s.block_date, s.stablecoin_transfer_count, s.stablecoin_transaction_count, w.stablecoin_active_wallet_count,
       TRY_CAST(CASE WHEN s.volume_units < 0 THEN '-' ELSE '' END || CAST(abs(s.volume_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(s.volume_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS stablecoin_quantity_transferred,
       n.transaction_count AS network_transaction_count,
       CASE WHEN n.transaction_count <> 0
            THEN CAST(s.stablecoin_transaction_count AS DOUBLE) / n.transaction_count END
           AS share_of_network_transactions
FROM chosen_sums s
LEFT JOIN chosen_wallets w ON s.block_date = w.block_date
LEFT JOIN daily_network_activity n ON s.block_date = n.block_date
