-- duplicate_keys: stated in plain SQL over the raw tables.
SELECT transaction_hash AS value, count(*) AS occurrences
FROM transactions WHERE transaction_hash IS NOT NULL
GROUP BY transaction_hash HAVING count(*) > 1
