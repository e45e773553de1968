-- Responses without a transport error, outside 4xx/5xx, with a body that is valid JSON.
SELECT DISTINCT ON (request_id) request_id, run_id, fetched_at, status, body
FROM api_responses
WHERE error IS NULL
  AND (status IS NULL OR status NOT BETWEEN 400 AND 599)
  AND json_valid(body)
