-- holder_balance_history: running balance of every CVD account by day.
-- Amounts are exact integers of 10^-18 units.
WITH
staged_assets AS (
    SELECT lower(contract_address) AS contract_address, asset_name, upper(asset_symbol) AS asset_symbol, issuer, decimals
    FROM monitored_assets WHERE decimals BETWEEN 0 AND 18
),
times AS (SELECT block_number, min(block_timestamp) AS at FROM blocks GROUP BY block_number),
dated AS (
    SELECT CAST(timezone('UTC', coalesce(t.block_timestamp, b.at)) AS DATE) AS found, lower(t.from_address) AS sender, lower(t.to_address) AS receiver,
           CASE WHEN regexp_full_match(t.quantity, '[0-9]{1,38}')
                 AND CAST(t.quantity AS HUGEINT) < CAST('1' || repeat('0', CAST(20 + a.decimals AS INTEGER)) AS HUGEINT)
                THEN CAST(t.quantity AS HUGEINT) * CAST('1' || repeat('0', CAST(18 - a.decimals AS INTEGER)) AS HUGEINT)
           END AS units
    FROM token_transfers t JOIN staged_assets a ON lower(t.address) = a.contract_address AND a.asset_symbol = 'CVD'
    LEFT JOIN times b ON t.block_number = b.block_number
),
legs AS (
    SELECT coalesce(found, (SELECT max(found) FROM dated)) AS block_date, receiver AS account, units AS credit, CAST(0 AS HUGEINT) AS debit FROM dated
    UNION ALL SELECT coalesce(found, (SELECT max(found) FROM dated)), sender, CAST(0 AS HUGEINT), units FROM dated
),
daily AS (SELECT account, block_date, sum(credit) AS credit, sum(debit) AS debit FROM legs GROUP BY account, block_date),
running AS (
    SELECT account, block_date, sum(credit) OVER w - sum(debit) OVER w AS units, lead(block_date) OVER w AS following
    FROM daily WINDOW w AS (PARTITION BY account ORDER BY block_date)
)
SELECT account, block_date,
       TRY_CAST(CASE WHEN units < 0 THEN '-' ELSE '' END || CAST(abs(units) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR)
                || '.' || lpad(CAST(abs(units) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS balance,
       coalesce(CAST(following - 1 AS DATE), (SELECT max(block_date) FROM daily)) AS valid_to
FROM running
