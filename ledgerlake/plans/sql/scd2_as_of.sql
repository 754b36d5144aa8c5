-- with: customers
SELECT customer_id, scd_version, segment, risk_rating, kyc_status, credit_score, is_current, effective_start_date, effective_end_date
FROM dim WHERE effective_start_date <= DATE '2024-01-15' AND DATE '2024-01-15' < effective_end_date
