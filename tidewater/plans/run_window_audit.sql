-- Requests started after their run's 300-second fetch window had closed.
WITH requests AS (
    SELECT DISTINCT ON (request_id) request_id, run_id, fetched_at
    FROM api_responses
)
SELECT q.request_id,
       q.run_id,
       r.host,
       q.fetched_at,
       (epoch_us(q.fetched_at) - epoch_us(r.started_at)) / 1e6 - 300 AS seconds_late
FROM requests q
JOIN producer_runs r USING (run_id)
WHERE epoch_us(q.fetched_at) - epoch_us(r.started_at) > 300 * 1000000
