-- Per run: spacing between consecutive requests, and short gaps that follow a success.
WITH requests AS (
    SELECT DISTINCT ON (request_id) request_id, run_id, fetched_at, status
    FROM api_responses
), gaps AS (
    SELECT run_id,
           (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 1e6 AS gap,
           lag(status) OVER w AS prev_status
    FROM requests
    WINDOW w AS (PARTITION BY run_id ORDER BY fetched_at, request_id)
)
SELECT run_id,
       count(*) AS gaps,
       min(gap) AS min_gap_s,
       max(gap) AS max_gap_s,
       avg(gap) AS mean_gap_s,
       count(*) FILTER (WHERE gap < 1.0 AND prev_status = 200) AS short_after_success
FROM gaps
WHERE gap IS NOT NULL
GROUP BY run_id
