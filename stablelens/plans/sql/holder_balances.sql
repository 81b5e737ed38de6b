-- holder_balances: stated in plain SQL over the raw tables.
-- All history: no date window; late, NULL-time and repeated rows count.
WITH
cvd_contracts AS (
    SELECT lower(contract_address) AS contract_address, decimals
    FROM monitored_assets
    WHERE decimals BETWEEN 0 AND 18 AND upper(asset_symbol) = 'CVD'
),
cvd_units AS (
    SELECT lower(t.to_address) AS to_account, lower(t.from_address) AS from_account,
           CASE WHEN regexp_full_match(t.quantity, '[0-9]{1,38}')
                 AND CAST(t.quantity AS HUGEINT) < CAST('1' || repeat('0', CAST(20 + c.decimals AS INTEGER)) AS HUGEINT)
                THEN CAST(t.quantity AS HUGEINT) * CAST('1' || repeat('0', CAST(18 - c.decimals AS INTEGER)) AS HUGEINT)
           END AS units
    FROM token_transfers t JOIN cvd_contracts c ON lower(t.address) = c.contract_address
),
legs AS (
    SELECT to_account AS account, units AS credit, CAST(0 AS HUGEINT) AS debit FROM cvd_units
    UNION ALL
    SELECT from_account AS account, CAST(0 AS HUGEINT) AS credit, units AS debit FROM cvd_units
),
holder_balances AS (
    SELECT account, TRY_CAST(CASE WHEN sum(credit) - sum(debit) < 0 THEN '-' ELSE '' END || CAST(abs(sum(credit) - sum(debit)) // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR) || '.' || lpad(CAST(abs(sum(credit) - sum(debit)) % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS balance FROM legs GROUP BY account
)
SELECT * FROM holder_balances
