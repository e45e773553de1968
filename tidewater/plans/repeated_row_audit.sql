-- Responses and messages logged more than once, and whether all copies are identical.
SELECT 'response' AS source,
       CAST(NULL AS VARCHAR) AS topic,
       CAST(NULL AS INTEGER) AS "partition",
       request_id AS position,
       count(*) AS copies,
       count(DISTINCT (run_id, fetched_at, elapsed_ms, status, body, error)) = 1 AS identical
FROM api_responses
GROUP BY request_id
HAVING count(*) > 1
UNION ALL
SELECT 'message',
       topic,
       "partition",
       "offset",
       count(*),
       count(DISTINCT (key, value, "timestamp", timestampType)) = 1
FROM topic_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
