-- Reads the tables that marts.sql defines.
SELECT CASE WHEN is_contract THEN 'Contracts' ELSE 'EOAs' END AS segment,
       count(DISTINCT wallet_address) AS wallet_count
FROM wallet_activity
GROUP BY 1
