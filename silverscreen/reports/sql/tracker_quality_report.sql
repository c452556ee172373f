SELECT datasource, p_ingestdate, count(*) AS messages, count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND device_id IS NULL) AS no_device,
       count(*) FILTER (readable AND (steps IS NULL OR steps < 0)) AS bad_steps,
       count(*) FILTER (readable AND eventtime IS NULL) AS no_time,
       count(*) FILTER (sent_day <> day(eventtime) OR sent_month <> month(eventtime) OR sent_hour <> hour(eventtime))
           AS clock_mismatch,
       count(*) FILTER (ingesttime > eventtime + INTERVAL 24 HOURS) AS late,
       count(*) FILTER (eventtime > ingesttime) AS ahead
FROM bronze_readings GROUP BY datasource, p_ingestdate
