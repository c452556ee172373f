-- The user lookup with its devices as numbers.
SELECT user_id,
       CASE WHEN regexp_full_match(device_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(device_id AS INTEGER) END AS user_device
FROM tracker_users
