-- with: customers
SELECT customer_id, snapshot_date, segment, risk_rating, kyc_status, country, credit_score, annual_income_usd, is_active, change_hash
FROM cust_hashed
