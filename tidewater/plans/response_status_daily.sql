-- Requests per UTC day and HTTP status (NULL for transport failures), with mean response time.
WITH requests AS (
    SELECT DISTINCT ON (request_id) request_id, fetched_at, elapsed_ms, status
    FROM api_responses
)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       status,
       count(*) AS requests,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM requests
GROUP BY ALL
