SELECT p_ingestdate, count(*) AS messages, count(device_id) AS clean, count(user_id) AS repairable,
       messages - clean - repairable AS stranded, (clean + coalesce(sum(lookup_rows), 0))::BIGINT AS silver_rows
FROM bronze_readings LEFT JOIN user_devices ON user_id = CASE WHEN device_id IS NULL THEN device_text END
GROUP BY p_ingestdate
