-- The account, balance and rank in every readable event.
-- uses: outbox_documents
SELECT id, try_cast(regexp_extract(doc ->> 'user_id', '^-?(0|[1-9]\d*)$') AS BIGINT) AS account_id,
    try_cast(regexp_extract(doc ->> 'balance', '^-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?$') AS DECIMAL(14, 2)) AS balance,
    try_cast(regexp_extract(doc ->> '$.rank.id', '^-?(0|[1-9]\d*)$') AS SMALLINT) AS rank_id,
    (list_count(json_extract_string(doc, ['$.user_id', '$.balance', '$.rank.id']))
        - list_count([account_id, balance, rank_id]))::INT AS failed_casts
FROM outbox_documents WHERE doc IS NOT NULL
