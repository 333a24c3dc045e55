-- The staged loyalty ranks.
SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks WHERE id > -1 AND length(name) <= 2048
