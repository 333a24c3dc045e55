-- The ranks above the first cursor.
SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks WHERE id > -1
