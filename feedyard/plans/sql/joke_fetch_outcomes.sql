-- Why each joke fetch loads or not, the first rule that applies.
SELECT fetch_id, run_seq,
  CASE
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
    ELSE 'loaded'
  END AS outcome
FROM joke_responses
