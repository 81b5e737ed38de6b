-- flow_anomaly_days: days over three standard deviations from the mean of the seven rows before.
-- Amounts are exact integers of 10^-18 units.
WITH
staged_assets AS (
    SELECT lower(contract_address) AS contract_address, asset_name, upper(asset_symbol) AS asset_symbol, issuer, decimals
    FROM monitored_assets WHERE decimals BETWEEN 0 AND 18
),
tracked AS (
    SELECT CAST(timezone('UTC', t.block_timestamp) AS DATE) AS block_date, a.asset_name, a.asset_symbol, a.issuer,
           lower(t.from_address) AS sender, lower(t.to_address) AS receiver,
           CASE WHEN regexp_full_match(t.quantity, '[0-9]{1,38}')
                 AND CAST(t.quantity AS HUGEINT) < CAST('1' || repeat('0', CAST(20 + a.decimals AS INTEGER)) AS HUGEINT)
                THEN CAST(t.quantity AS HUGEINT) * CAST('1' || repeat('0', CAST(18 - a.decimals AS INTEGER)) AS HUGEINT)
           END AS units
    FROM token_transfers t JOIN staged_assets a ON lower(t.address) = a.contract_address
    WHERE CAST(timezone('UTC', t.block_timestamp) AS DATE) >= DATE '2024-03-15'
),
flows AS (
    SELECT block_date, asset_name, asset_symbol, issuer, coalesce(sum(units), 0) / 1e18 AS volume,
           (coalesce(sum(units) FILTER (WHERE sender = '0x0000000000000000000000000000000000000000'), 0) - coalesce(sum(units) FILTER (WHERE receiver = '0x0000000000000000000000000000000000000000'), 0)) / 1e18 AS net
    FROM tracked GROUP BY block_date, asset_name, asset_symbol, issuer
),
series AS (
    SELECT block_date, asset_name, asset_symbol, 'quantity_transferred' AS metric, CAST(volume AS DOUBLE) AS value FROM flows
    UNION ALL SELECT block_date, asset_name, asset_symbol, 'net_issuance', CAST(net AS DOUBLE) FROM flows
),
judged AS (
    SELECT *, count(*) OVER w AS n, min(value) OVER w = max(value) OVER w AS level, min(value) OVER w AS low,
           avg(value) OVER w AS mean, stddev_samp(value) OVER w AS spread, min(block_date) OVER w AS since
    FROM series
    WINDOW w AS (PARTITION BY asset_name, metric ORDER BY block_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
unusual AS (
    SELECT block_date, asset_name, metric, asset_symbol, value, CASE WHEN level THEN low ELSE mean END AS trailing_mean,
           CASE WHEN level THEN 0.0 ELSE spread END AS trailing_stddev, since
    FROM judged WHERE n = 7 AND CASE WHEN level THEN value <> low ELSE abs(value - mean) > 3 * spread END
)
SELECT block_date, asset_name, metric, asset_symbol, value, trailing_mean, trailing_stddev,
       CASE WHEN trailing_stddev <> 0 THEN (value - trailing_mean) / trailing_stddev END AS deviations
FROM unusual
