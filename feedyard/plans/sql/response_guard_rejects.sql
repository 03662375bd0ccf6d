-- Fetches rejected by the response guard: HTTP errors, or bodies without the feed's marker text.
SELECT 'quake' AS feed, fetch_id, run_seq, http_status, 'http_error' AS reason
FROM quake_responses WHERE http_status <> 200
UNION ALL
SELECT 'person', fetch_id, run_seq, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'no_marker' END
FROM person_responses WHERE http_status <> 200 OR NOT contains(body, 'results')
UNION ALL
SELECT 'joke', fetch_id, run_seq, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'no_marker' END
FROM joke_responses WHERE http_status <> 200 OR NOT contains(body, 'setup')
