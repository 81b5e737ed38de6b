-- receipt_coverage: how each day's transactions were matched by receipts.
WITH
sent AS (
    SELECT DISTINCT transaction_hash, block_number, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date
    FROM transactions WHERE CAST(timezone('UTC', block_timestamp) AS DATE) >= DATE '2024-03-15'
),
matched AS (
    SELECT s.*,
           EXISTS (SELECT 1 FROM receipts r WHERE r.block_number = s.block_number AND r.transaction_hash = s.transaction_hash) AS joined,
           EXISTS (SELECT 1 FROM receipts r WHERE r.block_number = s.block_number AND lower(r.transaction_hash) = lower(s.transaction_hash)) AS near,
           EXISTS (SELECT 1 FROM receipts r WHERE lower(r.transaction_hash) = lower(s.transaction_hash)) AS there
    FROM sent s
),
misfiled AS (
    SELECT s.block_date, count(DISTINCT (lower(r.transaction_hash), r.block_number)) AS n
    FROM sent s JOIN receipts r ON lower(r.transaction_hash) = lower(s.transaction_hash) AND r.block_number <> s.block_number GROUP BY s.block_date
)
SELECT m.block_date, count(*) AS transaction_count, count(*) FILTER (WHERE joined) AS joined_count,
       count(*) FILTER (WHERE NOT there) AS missing_count, count(*) FILTER (WHERE near AND NOT joined) AS case_mismatch_count,
       coalesce(any_value(x.n), 0) AS misfiled_receipt_count
FROM matched m LEFT JOIN misfiled x ON m.block_date = x.block_date GROUP BY m.block_date
