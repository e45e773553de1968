-- The required profile paths missing from each first result, in check order.
WITH requests AS (
    SELECT DISTINCT ON (request_id) request_id, body
    FROM api_responses
    WHERE error IS NULL
      AND (status IS NULL OR status NOT BETWEEN 400 AND 599)
      AND json_valid(body)
      AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.results') = 'ARRAY'
      AND json_array_length(body, '$.results') > 0
), paths AS (
    SELECT * FROM (VALUES
        (1, 'gender'), (2, 'name.first'), (3, 'name.last'), (4, 'location.street.number'),
        (5, 'location.street.name'), (6, 'location.city'), (7, 'location.state'),
        (8, 'location.country'), (9, 'location.postcode'), (10, 'email'), (11, 'login.username'),
        (12, 'dob.date'), (13, 'registered.date'), (14, 'phone'), (15, 'picture.medium')
    ) AS p(n, path)
), checked AS (
    SELECT r.request_id, p.n, p.path,
           json_exists(r.body, '$.results[0].' || p.path) AS present
    FROM requests r CROSS JOIN paths p
)
SELECT request_id,
       coalesce(list(path ORDER BY n) FILTER (WHERE NOT present), []) AS missing,
       count(*) FILTER (WHERE NOT present) = 0 AS complete
FROM checked
GROUP BY request_id
