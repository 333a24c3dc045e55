-- Every payment element as typed columns; what is not spelled as a JSON number of the type is null.
-- uses: payment_elements
SELECT event_id, line_no, event_ts, order_id, element ->> 'product_id' AS product_id,
    try_cast(regexp_extract(element ->> 'quantity', '^-?(0|[1-9]\d*)$') AS INT) AS quantity,
    amounts[1] AS price, amounts[2] AS product_cost, amounts[3] AS bonus_payment, amounts[4] AS bonus_grant
FROM (
    SELECT *, [
        try_cast(regexp_extract(spelled, '^-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?$') AS DECIMAL(14, 2))
        FOR spelled IN json_extract_string(element, ['price', 'product_cost', 'bonus_payment', 'bonus_grant'])
    ] AS amounts
    FROM payment_elements
)
