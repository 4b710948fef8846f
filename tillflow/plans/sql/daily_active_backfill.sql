SELECT dt AS log_date, mid, uid, appid, area, os, ch, log_type, vs, hour AS log_hour, ts
FROM first_launches
