SELECT window_start, window_start + INTERVAL 6 HOURS AS window_end, count(*) AS messages,
       count(*) FILTER (device_id IS NULL) AS quarantined, quarantined / messages AS quarantined_share
FROM (SELECT date_trunc('hour', received_at) - to_hours(unnest(range(6))) AS window_start, device_id FROM raw_readings)
GROUP BY window_start
