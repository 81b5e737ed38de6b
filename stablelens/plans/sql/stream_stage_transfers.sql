-- stream_stage_transfers: stated in plain SQL over the raw tables.
SELECT transaction_hash, block_timestamp, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date, lower(address) AS token_address,
       lower(from_address) AS from_address, lower(to_address) AS to_address,
       CASE WHEN regexp_full_match(quantity, '[0-9]{1,38}') THEN CAST(quantity AS DECIMAL(38,0)) END AS quantity_raw
FROM token_transfers
