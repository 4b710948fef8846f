SELECT dt,
    concat_ws(',', if(grouping(area) = 0, 'area', NULL), if(grouping(os) = 0, 'os', NULL),
        if(grouping(ch) = 0, 'ch', NULL), if(grouping(vs) = 0, 'vs', NULL)) AS grouped_by,
    area, os, ch, vs, count(*) AS devices
FROM first_launches
GROUP BY dt, CUBE (area, os, ch, vs)
