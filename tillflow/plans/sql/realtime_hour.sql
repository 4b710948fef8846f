SELECT id, if(dt = DATE '2024-02-15', 'today', 'yesterday') AS series, hour, value
FROM hourly_metrics
WHERE dt IN (DATE '2024-02-14', DATE '2024-02-15')
