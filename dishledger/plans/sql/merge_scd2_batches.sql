-- The user history that results from yearly and then monthly batches.
WITH batched AS (
    SELECT * FROM user_docs
    QUALIFY row_number() OVER (
        PARTITION BY object_id, year(update_ts), CASE WHEN year(update_ts) >= 2024 THEN month(update_ts) END
        ORDER BY update_ts DESC
    ) = 1
), changed AS (
    SELECT * FROM batched
    QUALIFY [name, login] IS DISTINCT FROM lag([name, login]) OVER (PARTITION BY object_id ORDER BY update_ts)
)
SELECT object_id AS user_id, update_ts AS active_from,
    coalesce(lead(update_ts) OVER (PARTITION BY object_id ORDER BY update_ts) - INTERVAL 1 MICROSECOND,
        TIMESTAMP '2099-12-31') AS active_to,
    name, login
FROM changed
