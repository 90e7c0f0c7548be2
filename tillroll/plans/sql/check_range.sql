-- Payments whose instalment count lies outside 1 to 12.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM payments WHERE payment_installments < 1 OR payment_installments > 12
