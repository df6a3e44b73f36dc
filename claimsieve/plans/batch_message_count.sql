-- Messages per epoch-aligned 10-second arrival interval.
SELECT time_bucket(INTERVAL '10 seconds', arrival_time, TIMESTAMP '1970-01-01 00:00:00') AS batch_start,
       count(*) AS messages
FROM claim_messages
GROUP BY 1
