-- Reads the tables that marts.sql defines.
SELECT kpi, latest, prior_avg, latest - prior_avg AS delta FROM (
    SELECT 'transaction_count' AS kpi,
           coalesce(max(v) FILTER (WHERE rn = 1), 0.0) AS latest,
           coalesce(avg(v) FILTER (WHERE rn BETWEEN 2 AND 8), 0.0) AS prior_avg
    FROM (SELECT CAST(transaction_count AS DOUBLE) AS v, row_number() OVER (ORDER BY block_date DESC) AS rn FROM network_0)
UNION ALL
    SELECT 'total_gas_paid_eth' AS kpi,
           coalesce(max(v) FILTER (WHERE rn = 1), 0.0) AS latest,
           coalesce(avg(v) FILTER (WHERE rn BETWEEN 2 AND 8), 0.0) AS prior_avg
    FROM (SELECT CAST(total_gas_paid_eth AS DOUBLE) AS v, row_number() OVER (ORDER BY block_date DESC) AS rn FROM network_0)
)
