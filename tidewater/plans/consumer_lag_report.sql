-- Per partition of the user topic: latest offset and what is pending when nothing is committed.
WITH positions AS (
    SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_messages WHERE topic = 'user_data'
)
SELECT "partition",
       max("offset") AS latest_offset,
       CAST(NULL AS BIGINT) AS committed,
       count(*) AS pending,
       min("timestamp") AS oldest_pending_ts
FROM positions
GROUP BY "partition"
