-- A run at the cut-off and a run that sees everything, each with the last instant that it sees.
SELECT * FROM (VALUES (1, TIMESTAMP '2024-02-15'), (2, TIMESTAMP '2099-12-31')) runs(run, seen_until)
