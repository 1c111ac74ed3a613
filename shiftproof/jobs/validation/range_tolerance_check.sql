WITH s (column_name, statistics) AS (
    SELECT 'quantity', [min(quantity), max(quantity), avg(quantity)] FROM src_orders
    UNION ALL
    SELECT 'total_amount', [min(total_amount), max(total_amount), avg(total_amount)]
    FROM (SELECT total_amount::DECIMAL(18, 4) AS total_amount FROM src_orders)
    UNION ALL
    SELECT 'order_date', [min(micros) / 1e6, max(micros) / 1e6, avg(micros) / 1e6]
    FROM (SELECT epoch_us(order_date) AS micros FROM src_orders)
),
t (column_name, statistics) AS (
    SELECT 'quantity', [min(quantity), max(quantity), avg(quantity)] FROM tgt_orders
    UNION ALL
    SELECT 'total_amount', [min(total_amount), max(total_amount), avg(total_amount)]
    FROM (SELECT total_amount::DECIMAL(18, 4) AS total_amount FROM tgt_orders)
    UNION ALL
    SELECT 'order_date', [min(micros) / 1e6, max(micros) / 1e6, avg(micros) / 1e6]
    FROM (SELECT epoch_us(order_date) AS micros FROM tgt_orders)
),
compared AS (
    SELECT column_name, unnest(['min', 'max', 'avg']) AS statistic,
           unnest(s.statistics) AS source_value, unnest(t.statistics) AS target_value
    FROM s JOIN t USING (column_name)
)
SELECT *,
       CASE WHEN source_value IS NOT DISTINCT FROM target_value THEN 0
            ELSE 100 * abs(source_value - target_value) / nullif(abs(source_value), 0)
       END AS deviation_pct,
       (deviation_pct = 0) IS TRUE AS passed_exact,
       (deviation_pct <= 1) IS TRUE AS passed_one_pct
FROM compared
