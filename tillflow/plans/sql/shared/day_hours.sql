-- The hours of a day.
SELECT printf('%02d', unnest(range(24))) AS hour
