-- Per producer run: requests, accepted records, each reject reason, fetch span and accepted rate.
WITH requests AS (
    SELECT DISTINCT ON (request_id) * FROM api_responses
), classified AS (
    SELECT run_id, fetched_at,
           CASE
               WHEN error IS NOT NULL THEN 'transport_error'
               WHEN status BETWEEN 400 AND 599 THEN 'http_error'
               WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
               WHEN coalesce(json_type(body, '$.results'), '') <> 'ARRAY'
                    OR json_array_length(body, '$.results') = 0 THEN 'no_result'
               WHEN NOT (json_exists(body, '$.results[0].gender')
                         AND json_exists(body, '$.results[0].name.first')
                         AND json_exists(body, '$.results[0].name.last')
                         AND json_exists(body, '$.results[0].location.street.number')
                         AND json_exists(body, '$.results[0].location.street.name')
                         AND json_exists(body, '$.results[0].location.city')
                         AND json_exists(body, '$.results[0].location.state')
                         AND json_exists(body, '$.results[0].location.country')
                         AND json_exists(body, '$.results[0].location.postcode')
                         AND json_exists(body, '$.results[0].email')
                         AND json_exists(body, '$.results[0].login.username')
                         AND json_exists(body, '$.results[0].dob.date')
                         AND json_exists(body, '$.results[0].registered.date')
                         AND json_exists(body, '$.results[0].phone')
                         AND json_exists(body, '$.results[0].picture.medium')) THEN 'missing_field'
           END AS reason
    FROM requests
), per_run AS (
    SELECT run_id,
           count(*) AS requests,
           count(*) FILTER (WHERE reason IS NULL) AS accepted,
           count(*) FILTER (WHERE reason = 'transport_error') AS transport_error,
           count(*) FILTER (WHERE reason = 'http_error') AS http_error,
           count(*) FILTER (WHERE reason = 'invalid_json') AS invalid_json,
           count(*) FILTER (WHERE reason = 'no_result') AS no_result,
           count(*) FILTER (WHERE reason = 'missing_field') AS missing_field,
           min(fetched_at) AS first_fetch,
           max(fetched_at) AS last_fetch
    FROM classified
    GROUP BY run_id
)
SELECT r.run_id, r.state, r.host,
       coalesce(p.requests, 0) AS requests,
       coalesce(p.accepted, 0) AS accepted,
       coalesce(p.transport_error, 0) AS transport_error,
       coalesce(p.http_error, 0) AS http_error,
       coalesce(p.invalid_json, 0) AS invalid_json,
       coalesce(p.no_result, 0) AS no_result,
       coalesce(p.missing_field, 0) AS missing_field,
       p.first_fetch,
       p.last_fetch,
       coalesce(p.accepted, 0) / ((epoch_us(r.ended_at) - epoch_us(r.started_at)) / 1e6) AS accepted_per_s
FROM producer_runs r
LEFT JOIN per_run p USING (run_id)
