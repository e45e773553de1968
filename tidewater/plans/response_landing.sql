-- Raw responses once per request, with the UTC date they were fetched.
SELECT DISTINCT ON (request_id)
       request_id, run_id, fetched_at, elapsed_ms, status, body, error,
       CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date
FROM api_responses
