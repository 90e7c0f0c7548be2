-- Staged payments.
SELECT order_id, payment_sequential, payment_type, payment_installments,
       CAST(payment_value AS DECIMAL(18, 2)) AS payment_value
FROM payments
