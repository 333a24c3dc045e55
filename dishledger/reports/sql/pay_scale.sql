-- The courier tiers: from which mean rating to below which, the share of an amount, and the minimum pay.
SELECT * FROM (VALUES (1, 0, 4, 0.05, 100), (2, 4, 4.5, 0.07, 150), (3, 4.5, 4.9, 0.08, 175), (4, 4.9, 6, 0.10, 200))
    tiers(tier, from_rating, below_rating, share, minimum)
