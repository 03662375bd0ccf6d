-- The twenty joke ids served most often among loaded fetches.
WITH outcome AS (
  SELECT *, CASE
    WHEN http_status <> 200 THEN 'http_error'
    WHEN NOT contains(body, 'setup') THEN 'no_marker'
    WHEN NOT json_valid(body) THEN 'bad_json'
    WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
    WHEN NOT (json_exists(body, '$.id') AND json_exists(body, '$.type')
              AND json_exists(body, '$.setup') AND json_exists(body, '$.punchline')) THEN 'missing_field'
    WHEN json_type(body, '$.id') <> 'NULL'
         AND NOT (json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
                  AND TRY_CAST(json_extract(body, '$.id') AS INTEGER) IS NOT NULL) THEN 'bad_id'
    WHEN length(json_extract_string(body, '$.type')) > 50 THEN 'too_long'
    ELSE 'loaded' END AS outcome
  FROM joke_responses
), served AS (
  SELECT CAST(json_extract(body, '$.id') AS INTEGER) AS joke_id, count(*) AS served,
         min(load_ts) AS first_served, max(load_ts) AS last_served
  FROM outcome WHERE outcome = 'loaded' AND json_type(body, '$.id') <> 'NULL'
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY served DESC, joke_id) AS INTEGER) AS rank, joke_id, served,
       first_served, last_served
FROM served ORDER BY served DESC, joke_id LIMIT 20
