-- Different joke ids whose setups match up to case, spacing and punctuation.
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
    ELSE 'loaded' END AS outcome FROM joke_responses
), loaded AS (
  SELECT run_seq, load_ts, TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS joke_id,
         json_extract_string(body, '$.type') AS joke_type, json_extract_string(body, '$.setup') AS setup,
         json_extract_string(body, '$.punchline') AS punchline
  FROM outcome WHERE outcome = 'loaded'
), keyed AS (
  SELECT joke_id, arg_max_null(joke_type, run_seq) AS joke_type, arg_max_null(setup, run_seq) AS setup,
         arg_max_null(punchline, run_seq) AS punchline, min(run_seq) AS first_seq, arg_min_null(load_ts, run_seq) AS created
  FROM loaded WHERE joke_id IS NOT NULL GROUP BY joke_id
), kept AS (
  SELECT s.id, s.joke_id,
         CASE WHEN k.joke_id IS NULL THEN s.joke_type ELSE k.joke_type END AS joke_type,
         CASE WHEN k.joke_id IS NULL THEN s.setup ELSE k.setup END AS setup,
         CASE WHEN k.joke_id IS NULL THEN s.punchline ELSE k.punchline END AS punchline,
         s.created_at
  FROM joke_snapshot s LEFT JOIN keyed k ON s.joke_id = k.joke_id
), fresh AS (
  SELECT joke_id, joke_type, setup, punchline, first_seq, created FROM keyed
  WHERE joke_id NOT IN (SELECT joke_id FROM joke_snapshot WHERE joke_id IS NOT NULL)
  UNION ALL
  SELECT joke_id, joke_type, setup, punchline, run_seq, load_ts FROM loaded WHERE joke_id IS NULL
), final AS (
  SELECT * FROM kept
  UNION ALL
  SELECT (SELECT max(id) FROM joke_snapshot) + row_number() OVER (ORDER BY first_seq) AS id,
         joke_id, joke_type, setup, punchline, created AS created_at
  FROM fresh
)
, normed AS (SELECT joke_id, trim(regexp_replace(regexp_replace(lower(setup), '[^\p{L}\p{N}]', ' ', 'g'), ' +', ' ', 'g')) AS norm
             FROM final WHERE joke_id IS NOT NULL AND setup IS NOT NULL)
SELECT norm, list_sort(list(DISTINCT joke_id)) AS joke_ids, count(*) AS rows FROM normed GROUP BY norm HAVING count(DISTINCT joke_id) >= 2
