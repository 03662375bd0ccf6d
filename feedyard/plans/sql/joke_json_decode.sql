-- Successful joke fetches whose body is a JSON object with the four keys, decoded.
SELECT fetch_id, run_seq, load_ts,
       CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(body, '$.id') AS INTEGER) END AS id,
       json_extract_string(body, '$.type') AS type,
       json_extract_string(body, '$.setup') AS setup,
       json_extract_string(body, '$.punchline') AS punchline
FROM joke_responses
WHERE http_status = 200 AND json_valid(body)
  AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
  AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
           THEN json_exists(body, '$.id') AND json_exists(body, '$.type')
                AND json_exists(body, '$.setup') AND json_exists(body, '$.punchline')
           ELSE false END
