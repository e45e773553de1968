-- Missing offset ranges inside each partition of the user topic.
WITH offsets AS (
    SELECT DISTINCT "partition", "offset" FROM topic_messages WHERE topic = 'user_data'
), paired AS (
    SELECT "partition", "offset",
           lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS next_offset
    FROM offsets
)
SELECT "partition",
       "offset" + 1 AS gap_start,
       next_offset - 1 AS gap_end,
       next_offset - "offset" - 1 AS missing
FROM paired
WHERE next_offset > "offset" + 1
