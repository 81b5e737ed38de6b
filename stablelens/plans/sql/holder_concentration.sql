-- holder_concentration: holders of each symbol and how their balances are spread.
-- Amounts are exact integers of 10^-18 units.
WITH
staged_assets AS (
    SELECT lower(contract_address) AS contract_address, asset_name, upper(asset_symbol) AS asset_symbol, issuer, decimals
    FROM monitored_assets WHERE decimals BETWEEN 0 AND 18
),
tracked AS (
    SELECT a.asset_symbol, lower(t.from_address) AS sender, lower(t.to_address) AS receiver,
           CASE WHEN regexp_full_match(t.quantity, '[0-9]{1,38}')
                 AND CAST(t.quantity AS HUGEINT) < CAST('1' || repeat('0', CAST(20 + a.decimals AS INTEGER)) AS HUGEINT)
                THEN CAST(t.quantity AS HUGEINT) * CAST('1' || repeat('0', CAST(18 - a.decimals AS INTEGER)) AS HUGEINT)
           END AS units
    FROM token_transfers t JOIN staged_assets a ON lower(t.address) = a.contract_address
),
legs AS (
    SELECT asset_symbol, receiver AS account, units AS credit, CAST(0 AS HUGEINT) AS debit FROM tracked
    UNION ALL SELECT asset_symbol, sender, CAST(0 AS HUGEINT), units FROM tracked
),
holders AS (
    SELECT asset_symbol, account, sum(credit) - sum(debit) AS units FROM legs
    WHERE account <> '0x0000000000000000000000000000000000000000' GROUP BY asset_symbol, account HAVING sum(credit) - sum(debit) > 0
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asset_symbol ORDER BY units DESC) AS place, sum(units) OVER (PARTITION BY asset_symbol) AS held FROM holders)
SELECT asset_symbol, count(*) AS holder_count, TRY_CAST(CASE WHEN any_value(held) < 0 THEN '-' ELSE '' END || CAST(abs(any_value(held)) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR)
                || '.' || lpad(CAST(abs(any_value(held)) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS held_total,
       CAST(sum(units) FILTER (WHERE place <= 10) AS DOUBLE) / CAST(any_value(held) AS DOUBLE) AS top10_share,
       sum(pow(CAST(units AS DOUBLE) / CAST(held AS DOUBLE), 2)) AS concentration_index
FROM ranked GROUP BY asset_symbol
