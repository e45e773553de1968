-- The user topic, one row per position, with the seven source columns.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages
WHERE topic = 'user_data'
