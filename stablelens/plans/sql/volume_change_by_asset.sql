-- volume_change_by_asset: each asset's latest volume against its mean over the seven days before.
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
days AS (SELECT block_date, row_number() OVER (ORDER BY block_date DESC) AS place FROM (SELECT DISTINCT block_date FROM flows)),
compared AS (
    SELECT asset_name, asset_symbol, issuer, coalesce(sum(volume) FILTER (WHERE place = 1), 0) AS latest,
           coalesce(sum(volume) FILTER (WHERE place BETWEEN 2 AND 8) / (SELECT nullif(count(*), 0) FROM days WHERE place BETWEEN 2 AND 8), 0) AS prior
    FROM flows JOIN days USING (block_date) GROUP BY asset_name, asset_symbol, issuer
)
SELECT asset_name, asset_symbol, issuer, latest AS latest_volume, prior AS prior_avg_volume, latest - prior AS volume_change,
       (latest - prior) / nullif(sum(latest - prior) OVER (), 0) AS share_of_change,
       row_number() OVER (ORDER BY abs(latest - prior) DESC, asset_name) AS driver_rank
FROM compared
