-- Staged buyer records.
SELECT customer_id, customer_unique_id, customer_city, customer_state FROM customers
