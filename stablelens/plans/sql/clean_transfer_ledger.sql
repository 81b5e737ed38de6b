-- clean_transfer_ledger: each event of a tracked token once, dated by its block where it has no time, with its exact amount.
-- Amounts are exact integers of 10^-18 units.
WITH
staged_assets AS (
    SELECT lower(contract_address) AS contract_address, asset_name, upper(asset_symbol) AS asset_symbol, issuer, decimals
    FROM monitored_assets WHERE decimals BETWEEN 0 AND 18
),
times AS (SELECT block_number, min(block_timestamp) AS at FROM blocks GROUP BY block_number),
events AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY block_timestamp DESC NULLS LAST) AS copy FROM token_transfers
),
entries AS (
    SELECT t.transaction_hash, t.log_index, a.asset_name, a.asset_symbol, coalesce(t.block_timestamp, b.at) AS block_timestamp,
           lower(t.from_address) AS from_address, lower(t.to_address) AS to_address,
           CASE WHEN regexp_full_match(t.quantity, '[0-9]{1,38}')
                 AND CAST(t.quantity AS HUGEINT) < CAST('1' || repeat('0', CAST(20 + a.decimals AS INTEGER)) AS HUGEINT)
                THEN CAST(t.quantity AS HUGEINT) * CAST('1' || repeat('0', CAST(18 - a.decimals AS INTEGER)) AS HUGEINT)
           END AS units
    FROM events t JOIN staged_assets a ON lower(t.address) = a.contract_address LEFT JOIN times b ON t.block_number = b.block_number
    WHERE t.copy = 1
)
SELECT transaction_hash, log_index, asset_name, asset_symbol, block_timestamp, from_address, to_address,
       TRY_CAST(CASE WHEN units < 0 THEN '-' ELSE '' END || CAST(abs(units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR)
                || '.' || lpad(CAST(abs(units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS amount
FROM entries WHERE units IS NOT NULL
