WITH banded AS (
    SELECT dt, 'age' AS dimension,
        CASE WHEN user_age < 20 THEN '<20' WHEN user_age < 30 THEN '20-29'
            WHEN user_age >= 30 THEN '>=30' ELSE 'unknown' END AS band
    FROM sales
    UNION ALL
    SELECT dt, 'gender', if(user_gender IN ('M', 'F'), user_gender, 'unknown') FROM sales
)
SELECT dt, dimension, band, count(*) AS sale_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dt, dimension) AS share
FROM banded
GROUP BY dt, dimension, band
