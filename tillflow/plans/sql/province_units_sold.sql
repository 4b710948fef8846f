SELECT p.province_id, coalesce(province_name, 'unknown') AS name,
    coalesce(sum(quantity), 0)::BIGINT AS value
FROM provinces p
FULL JOIN sales s ON s.province_id = p.province_id
GROUP BY ALL
