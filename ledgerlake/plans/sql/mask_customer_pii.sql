-- with: customers
SELECT customer_id, snapshot_date, email_masked, phone_masked, dob_token FROM cust_rows
