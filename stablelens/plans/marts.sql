-- Staged tables and marts in plain SQL over the raw tables, for the statements in sql/ to build on.
-- Staged inputs for as_of 2024-04-14 and a 30-day lookback: first day 2024-03-15.
-- A whole number is text of 1 to 38 ASCII digits; anything else reads as NULL.
-- Token amounts are carried as exact integers of 10^-18 units (HUGEINT).
WITH
staged_assets AS (
    SELECT lower(contract_address) AS contract_address, asset_name, upper(asset_symbol) AS asset_symbol,
           lower(asset_type) AS asset_type, lower(chain) AS chain, issuer, decimals
    FROM monitored_assets
    WHERE decimals BETWEEN 0 AND 18
),
staged_blocks AS (
    SELECT block_number, block_timestamp, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date,
           CASE WHEN regexp_full_match(base_fee_per_gas, '[0-9]{1,38}') THEN CAST(base_fee_per_gas AS DECIMAL(38,0)) END AS base_fee_per_gas_wei
    FROM blocks
    WHERE CAST(timezone('UTC', block_timestamp) AS DATE) >= DATE '2024-03-15'
),
staged_transactions AS (
    SELECT block_number, transaction_hash, lower(from_address) AS from_address, lower(to_address) AS to_address,
           block_timestamp, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date, CASE WHEN regexp_full_match(value, '[0-9]{1,38}') THEN CAST(value AS DECIMAL(38,0)) END AS value_wei
    FROM transactions
    WHERE CAST(timezone('UTC', block_timestamp) AS DATE) >= DATE '2024-03-15'
),
staged_receipts AS (
    SELECT block_number, transaction_hash, CASE WHEN regexp_full_match(gas_used, '[0-9]{1,38}') THEN CAST(gas_used AS DECIMAL(38,0)) END AS gas_used,
           CASE WHEN regexp_full_match(effective_gas_price, '[0-9]{1,38}') THEN CAST(effective_gas_price AS DECIMAL(38,0)) END AS effective_gas_price_wei, status AS tx_status
    FROM receipts
),
staged_transfers AS (
    SELECT transaction_hash, block_timestamp, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date, lower(address) AS token_address,
           lower(from_address) AS from_address, lower(to_address) AS to_address,
           CASE WHEN regexp_full_match(quantity, '[0-9]{1,38}') THEN CAST(quantity AS HUGEINT) END AS quantity_raw
    FROM token_transfers
    WHERE CAST(timezone('UTC', block_timestamp) AS DATE) >= DATE '2024-03-15'
),
staged_accounts AS (
    SELECT lower(address) AS address, is_contract FROM accounts
),
contract_flags AS (
    SELECT lower(address) AS address, bool_or(coalesce(is_contract, false)) AS is_contract
    FROM accounts GROUP BY lower(address)
),
tracked_units AS (
    -- units: the amount in 10^-18 token units, NULL when unknown or above 20 whole digits
    SELECT t.transaction_hash, t.block_timestamp, t.block_date, t.token_address, t.from_address, t.to_address,
           a.asset_name, a.asset_symbol, a.issuer,
           CASE WHEN t.quantity_raw < CAST('1' || repeat('0', CAST(20 + a.decimals AS INTEGER)) AS HUGEINT)
                THEN t.quantity_raw * CAST('1' || repeat('0', CAST(18 - a.decimals AS INTEGER)) AS HUGEINT) END AS units
    FROM staged_transfers t JOIN staged_assets a ON t.token_address = a.contract_address
),
with_receipts AS (
    SELECT t.block_date, t.transaction_hash, t.from_address, t.to_address,
           r.tx_status, r.gas_used, r.effective_gas_price_wei
    FROM staged_transactions t
    LEFT JOIN staged_receipts r ON t.block_number = r.block_number AND t.transaction_hash = r.transaction_hash
),
daily_transaction_stats AS (
    SELECT block_date, count(*) AS transaction_count,
           count(DISTINCT from_address) AS active_senders, count(DISTINCT to_address) AS active_receivers,
           count(*) FILTER (WHERE tx_status = 1) AS successful_transaction_count,
           CAST(sum(gas_used) AS DECIMAL(38,0)) AS total_gas_used,
           sum(CAST(effective_gas_price_wei AS HUGEINT) * CAST(gas_used AS HUGEINT)) AS fee_units
    FROM with_receipts GROUP BY block_date
),
daily_block_stats AS (
    SELECT block_date, count(*) AS block_count,
           CAST(avg(CAST(base_fee_per_gas_wei AS DOUBLE)) AS DOUBLE) / 1e9 AS avg_base_fee_gwei
    FROM staged_blocks GROUP BY block_date
),
daily_network_activity AS (
    SELECT x.block_date, b.block_count, x.transaction_count, x.active_senders, x.active_receivers,
           x.successful_transaction_count, x.total_gas_used,
           TRY_CAST(CASE WHEN x.fee_units < 0 THEN '-' ELSE '' END || CAST(abs(x.fee_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(x.fee_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS total_gas_paid_eth,
           b.avg_base_fee_gwei
    FROM daily_transaction_stats x LEFT JOIN daily_block_stats b ON x.block_date = b.block_date
),
wallet_rows AS (
    SELECT block_date, asset_symbol, from_address AS wallet FROM tracked_units
    UNION ALL
    SELECT block_date, asset_symbol, to_address AS wallet FROM tracked_units
),
daily_asset_active_wallets AS (
    SELECT block_date, asset_symbol, count(DISTINCT wallet) AS active_wallet_count
    FROM wallet_rows WHERE wallet IS NOT NULL AND wallet <> '0x0000000000000000000000000000000000000000'
    GROUP BY block_date, asset_symbol
),
daily_active_wallets AS (
    SELECT block_date, count(DISTINCT wallet) AS stablecoin_active_wallet_count
    FROM wallet_rows WHERE wallet IS NOT NULL AND wallet <> '0x0000000000000000000000000000000000000000'
    GROUP BY block_date
),
flow_sums AS (
    SELECT block_date, asset_name, asset_symbol, issuer,
           count(*) AS transfer_count, count(DISTINCT transaction_hash) AS transaction_count,
           sum(units) AS volume_units,
           sum(CASE WHEN from_address = '0x0000000000000000000000000000000000000000' THEN units ELSE 0 END) AS minted_units,
           sum(CASE WHEN to_address = '0x0000000000000000000000000000000000000000' THEN units ELSE 0 END) AS burned_units,
           count(*) FILTER (WHERE from_address = '0x0000000000000000000000000000000000000000') AS mint_event_count,
           count(*) FILTER (WHERE to_address = '0x0000000000000000000000000000000000000000') AS burn_event_count
    FROM tracked_units GROUP BY block_date, asset_name, asset_symbol, issuer
),
daily_asset_flows AS (
    SELECT f.block_date, f.asset_name, f.asset_symbol, f.issuer, f.transfer_count, f.transaction_count,
           w.active_wallet_count,
           TRY_CAST(CASE WHEN f.volume_units < 0 THEN '-' ELSE '' END || CAST(abs(f.volume_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(f.volume_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS quantity_transferred,
           TRY_CAST(CASE WHEN f.minted_units < 0 THEN '-' ELSE '' END || CAST(abs(f.minted_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(f.minted_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS minted_quantity,
           TRY_CAST(CASE WHEN f.burned_units < 0 THEN '-' ELSE '' END || CAST(abs(f.burned_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(f.burned_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS burned_quantity,
           TRY_CAST(CASE WHEN f.minted_units - f.burned_units < 0 THEN '-' ELSE '' END || CAST(abs(f.minted_units - f.burned_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(f.minted_units - f.burned_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS net_issuance,
           f.mint_event_count, f.burn_event_count
    FROM flow_sums f
    LEFT JOIN daily_asset_active_wallets w ON f.block_date = w.block_date AND f.asset_symbol = w.asset_symbol
),
share_sums AS (
    SELECT block_date, count(*) AS stablecoin_transfer_count,
           count(DISTINCT transaction_hash) AS stablecoin_transaction_count, sum(units) AS volume_units
    FROM tracked_units GROUP BY block_date
),
daily_network_share AS (
    SELECT s.block_date, s.stablecoin_transfer_count, s.stablecoin_transaction_count,
           w.stablecoin_active_wallet_count,
           TRY_CAST(CASE WHEN s.volume_units < 0 THEN '-' ELSE '' END || CAST(abs(s.volume_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(s.volume_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS stablecoin_quantity_transferred,
           n.transaction_count AS network_transaction_count,
           CASE WHEN n.transaction_count <> 0
                THEN CAST(s.stablecoin_transaction_count AS DOUBLE) / n.transaction_count END
               AS share_of_network_transactions
    FROM share_sums s
    LEFT JOIN daily_active_wallets w ON s.block_date = w.block_date
    LEFT JOIN daily_network_activity n ON s.block_date = n.block_date
),
wallet_legs AS (
    SELECT asset_name, asset_symbol, issuer, from_address AS wallet_address, block_timestamp, block_date,
           transaction_hash, units AS outflow_units, CAST(0 AS HUGEINT) AS inflow_units
    FROM tracked_units
    UNION ALL
    SELECT asset_name, asset_symbol, issuer, to_address AS wallet_address, block_timestamp, block_date,
           transaction_hash, CAST(0 AS HUGEINT) AS outflow_units, units AS inflow_units
    FROM tracked_units
),
wallet_sums AS (
    SELECT asset_name, asset_symbol, issuer, wallet_address,
           min(block_timestamp) AS first_seen_at, max(block_timestamp) AS last_seen_at,
           count(DISTINCT transaction_hash) AS transaction_count,
           sum(inflow_units) AS in_units, sum(outflow_units) AS out_units,
           count(DISTINCT block_date) AS active_days
    FROM wallet_legs
    WHERE wallet_address IS NOT NULL AND wallet_address <> '0x0000000000000000000000000000000000000000'
    GROUP BY asset_name, asset_symbol, issuer, wallet_address
),
wallet_activity AS (
    SELECT w.asset_name, w.asset_symbol, w.issuer, w.wallet_address, w.first_seen_at, w.last_seen_at,
           w.transaction_count,
           TRY_CAST(CASE WHEN w.in_units < 0 THEN '-' ELSE '' END || CAST(abs(w.in_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(w.in_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS gross_inflow,
           TRY_CAST(CASE WHEN w.out_units < 0 THEN '-' ELSE '' END || CAST(abs(w.out_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(w.out_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS gross_outflow,
           TRY_CAST(CASE WHEN w.in_units - w.out_units < 0 THEN '-' ELSE '' END || CAST(abs(w.in_units - w.out_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(w.in_units - w.out_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS net_flow,
           w.active_days, coalesce(c.is_contract, false) AS is_contract
    FROM wallet_sums w LEFT JOIN contract_flags c ON w.wallet_address = c.address
),
-- Marts as the dashboard reads them: NULL numbers as 0.
network_0 AS (
    SELECT block_date, coalesce(block_count, 0) AS block_count, coalesce(transaction_count, 0) AS transaction_count,
           coalesce(total_gas_paid_eth, 0) AS total_gas_paid_eth
    FROM daily_network_activity
),
flows_0 AS (
    SELECT block_date, asset_name, asset_symbol, issuer,
           coalesce(transfer_count, 0) AS transfer_count, coalesce(transaction_count, 0) AS transaction_count,
           coalesce(active_wallet_count, 0) AS active_wallet_count,
           coalesce(quantity_transferred, 0) AS quantity_transferred, coalesce(minted_quantity, 0) AS minted_quantity,
           coalesce(burned_quantity, 0) AS burned_quantity, coalesce(net_issuance, 0) AS net_issuance,
           coalesce(mint_event_count, 0) AS mint_event_count, coalesce(burn_event_count, 0) AS burn_event_count
    FROM daily_asset_flows
),
share_0 AS (
    SELECT block_date, coalesce(stablecoin_transfer_count, 0) AS stablecoin_transfer_count,
           coalesce(stablecoin_transaction_count, 0) AS stablecoin_transaction_count,
           coalesce(stablecoin_active_wallet_count, 0) AS stablecoin_active_wallet_count,
           coalesce(stablecoin_quantity_transferred, 0) AS stablecoin_quantity_transferred,
           coalesce(network_transaction_count, 0) AS network_transaction_count,
           coalesce(share_of_network_transactions, 0) AS share_of_network_transactions
    FROM daily_network_share
),
wallets_0 AS (
    SELECT asset_name, asset_symbol, issuer, wallet_address, coalesce(transaction_count, 0) AS transaction_count,
           coalesce(gross_inflow, 0) AS gross_inflow, coalesce(gross_outflow, 0) AS gross_outflow,
           coalesce(net_flow, 0) AS net_flow, coalesce(active_days, 0) AS active_days, is_contract
    FROM wallet_activity
)
