WITH hits AS (
    SELECT order_detail_id,
        CASE WHEN user_age < 20 THEN '<20' WHEN user_age < 30 THEN '20-29'
            WHEN user_age >= 30 THEN '>=30' ELSE 'unknown' END AS age,
        if(user_gender IN ('M', 'F'), user_gender, 'unknown') AS gender
    FROM sales
    WHERE dt = DATE '2024-02-15' AND regexp_matches(sku_name, '[Ss][Mm][Aa][Rr][Tt]')
        AND regexp_matches(sku_name, '[Ll][Aa][Mm][Pp]')
), bands AS (
    SELECT 'age' AS section, unnest(['<20', '20-29', '>=30', 'unknown']) AS name
    UNION ALL
    SELECT 'gender', unnest(['M', 'F', 'unknown'])
)
SELECT 'total' AS section, 'hits' AS name, count(*) AS value, NULL::DOUBLE AS share FROM hits
UNION ALL
SELECT section, name, count(order_detail_id),
    count(order_detail_id) / nullif((SELECT count(*) FROM hits), 0)
FROM bands
LEFT JOIN hits ON name = if(section = 'age', age, gender)
GROUP BY section, name
UNION ALL
SELECT 'detail', order_detail_id, row_number() OVER (ORDER BY order_detail_id) AS hit_no, NULL
FROM hits
QUALIFY hit_no <= 10
