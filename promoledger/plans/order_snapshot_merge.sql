-- Stored orders, replaced or joined by the last exported row of each order.
WITH fields AS (SELECT line_id, string_split(line, chr(9)) AS f FROM order_export),
typed AS (
    SELECT line_id, f, TRY_CAST(f[1] AS BIGINT) AS order_id, TRY_CAST(f[2] AS BIGINT) AS user_id,
           TRY_CAST(f[3] AS TIMESTAMP) AS created_at, TRY_CAST(f[4] AS INTEGER) AS kind, TRY_CAST(f[5] AS INTEGER) AS status,
           TRY_CAST(f[6] AS BIGINT) AS paid_amount, TRY_CAST(f[8] AS TIMESTAMP) AS updated_at
    FROM fields WHERE len(f) = 8
),
readable AS (
    SELECT * FROM typed
    WHERE order_id IS NOT NULL AND (user_id IS NOT NULL OR f[2] = '\N') AND (created_at IS NOT NULL OR f[3] = '\N')
      AND (kind IS NOT NULL OR f[4] = '\N') AND (status IS NOT NULL OR f[5] = '\N')
      AND (paid_amount IS NOT NULL OR f[6] = '\N') AND (updated_at IS NOT NULL OR f[8] = '\N')
),
newest AS (
    SELECT * FROM readable
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
)
SELECT order_id, user_id, created_at, kind, status, paid_amount FROM newest
UNION ALL
SELECT DISTINCT order_id, user_id, created_at, kind, status, paid_amount FROM purchases
WHERE order_id NOT IN (SELECT order_id FROM newest)
