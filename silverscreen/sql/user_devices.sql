-- One row per user of the lookup.
SELECT user_id, count(*) AS lookup_rows, count(DISTINCT user_device) AS devices,
       CASE WHEN count(DISTINCT user_device) = 1 THEN min(user_device) END AS only_device
FROM user_rows WHERE user_id IS NOT NULL GROUP BY user_id
