-- Reads the tables that marts.sql defines.
,
estimated AS (
    SELECT n.block_date, n.transaction_count AS network_transaction_count,
           CAST(coalesce(sum(f.transfer_count), 0) AS BIGINT) AS stablecoin_transfer_count,
           CAST(coalesce(sum(f.transaction_count), 0) AS BIGINT) AS stablecoin_transaction_count,
           CAST(coalesce(sum(f.active_wallet_count), 0) AS BIGINT) AS stablecoin_active_wallet_count,
           CAST(coalesce(sum(f.quantity_transferred), 0) AS DECIMAL(38,18)) AS stablecoin_quantity_transferred
    FROM network_0 n
    LEFT JOIN flows_0 f ON f.block_date = n.block_date AND f.asset_symbol IN ('CVD', 'HLD')
    GROUP BY n.block_date, n.transaction_count
)
SELECT block_date, network_transaction_count, stablecoin_transfer_count, stablecoin_transaction_count,
       stablecoin_active_wallet_count, stablecoin_quantity_transferred,
       CASE WHEN network_transaction_count <> 0
            THEN CAST(stablecoin_transaction_count AS DOUBLE) / network_transaction_count ELSE 0.0 END
           AS share_of_network_transactions
FROM estimated
