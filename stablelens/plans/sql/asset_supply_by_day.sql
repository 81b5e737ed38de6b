-- asset_supply_by_day: stated in plain SQL over the raw tables.
-- All history; each event once; a missing time is taken from the block. Amounts are exact integers of 10^-18 units.
WITH
staged_assets AS (
    SELECT lower(contract_address) AS contract_address, asset_name, upper(asset_symbol) AS asset_symbol,
           issuer, decimals
    FROM monitored_assets
    WHERE decimals BETWEEN 0 AND 18
),
events AS (
    SELECT t.*, coalesce(t.block_timestamp, b.at) AS at,
           row_number() OVER (PARTITION BY transaction_hash, log_index
                              ORDER BY t.block_timestamp DESC NULLS LAST) AS copy
    FROM token_transfers t
    LEFT JOIN (SELECT block_number, min(block_timestamp) AS at FROM blocks GROUP BY block_number) b
           ON t.block_number = b.block_number
),
units AS (
    SELECT CAST(timezone('UTC', t.at) AS DATE) AS block_date, a.asset_name, a.asset_symbol, a.issuer,
           lower(t.from_address) AS from_address, lower(t.to_address) AS to_address,
           CASE WHEN regexp_full_match(t.quantity, '[0-9]{1,38}')
                 AND CAST(t.quantity AS HUGEINT) < CAST('1' || repeat('0', CAST(20 + a.decimals AS INTEGER)) AS HUGEINT)
                THEN CAST(t.quantity AS HUGEINT) * CAST('1' || repeat('0', CAST(18 - a.decimals AS INTEGER)) AS HUGEINT)
           END AS units
    FROM events t JOIN staged_assets a ON lower(t.address) = a.contract_address
    WHERE t.copy = 1 AND t.at IS NOT NULL
),
daily AS (
    SELECT block_date, asset_name, asset_symbol, issuer,
           coalesce(sum(units) FILTER (WHERE from_address = '0x0000000000000000000000000000000000000000'), 0)
         - coalesce(sum(units) FILTER (WHERE to_address = '0x0000000000000000000000000000000000000000'), 0) AS net_units
    FROM units GROUP BY block_date, asset_name, asset_symbol, issuer
),
running AS (
    SELECT *, sum(net_units) OVER (PARTITION BY asset_name, asset_symbol, issuer ORDER BY block_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS supply_units
    FROM daily
)
SELECT block_date, asset_name, asset_symbol, issuer,
       TRY_CAST(CASE WHEN net_units < 0 THEN '-' ELSE '' END
                || CAST(abs(net_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.'
                || lpad(CAST(abs(net_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0')
                AS DECIMAL(38,18)) AS net_issuance,
       TRY_CAST(CASE WHEN supply_units < 0 THEN '-' ELSE '' END
                || CAST(abs(supply_units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.'
                || lpad(CAST(abs(supply_units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0')
                AS DECIMAL(38,18)) AS circulating_supply
FROM running
