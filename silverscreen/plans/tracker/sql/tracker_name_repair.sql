WITH wearers AS (
    SELECT name, min(device_id) AS device_id FROM bronze_readings
    WHERE trim(name, ' ') <> '' GROUP BY name HAVING count(DISTINCT device_id) = 1
)
SELECT value, name, wearers.device_id, count(*) AS copies
FROM bronze_readings AS r
LEFT JOIN user_devices ON user_id = device_text
LEFT JOIN wearers USING (name)
WHERE readable AND r.device_id IS NULL AND only_device IS NULL
GROUP BY ALL
