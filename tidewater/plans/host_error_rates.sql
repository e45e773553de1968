-- Requests per producer host and the share lost to transport or HTTP errors.
WITH requests AS (
    SELECT DISTINCT ON (request_id) request_id, run_id, status, error
    FROM api_responses
)
SELECT r.host,
       count(*) AS requests,
       count(*) FILTER (WHERE q.error IS NOT NULL) AS transport_errors,
       count(*) FILTER (WHERE q.error IS NULL AND q.status BETWEEN 400 AND 599) AS http_errors,
       (count(*) FILTER (WHERE q.error IS NOT NULL)
        + count(*) FILTER (WHERE q.error IS NULL AND q.status BETWEEN 400 AND 599)) / count(*) AS error_rate
FROM requests q
LEFT JOIN producer_runs r USING (run_id)
GROUP BY r.host
