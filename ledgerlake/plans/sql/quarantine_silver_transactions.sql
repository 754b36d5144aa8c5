-- with: transactions
SELECT *, 'Negative amount_usd' AS quarantine_reason, TIMESTAMP '2025-01-01 00:00:00' AS quarantined_ts
FROM typed WHERE amount_usd < 0
