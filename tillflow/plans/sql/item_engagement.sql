SELECT sku_id, count(*) FILTER (evid = 'clickItem') AS views,
    count(DISTINCT mid) FILTER (evid = 'clickItem') AS viewers,
    count(*) FILTER (evid = 'addCart') AS cart_adds,
    count(*) FILTER (evid = 'addFavor') AS favourites,
    count(*) FILTER (evid = 'addComment') AS comments,
    count(*) FILTER (evid = 'coupon') AS coupons,
    coalesce(sum(quantity), 0)::BIGINT AS units, units / nullif(views, 0) AS units_per_view
FROM (
    SELECT itemid AS sku_id, evid, mid FROM app_events
    UNION ALL BY NAME
    SELECT sku_id, quantity FROM sales
)
WHERE sku_id IS NOT NULL
GROUP BY sku_id
