-- The first probe year holding an event really dated in that year, and its earliest time.
WITH fetches AS (
  SELECT probe_year, regexp_extract_all(body, '(?:[^"\r\n]|"(?:[^"]|"")*")+') AS recs FROM probe_responses WHERE http_status = 200
), unquoted AS (
  SELECT *, list_transform(regexp_extract_all(',' || recs[1], ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: CASE WHEN starts_with(x, '"') AND length(x) >= 2 THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS header FROM fetches
), lines AS (
  SELECT u.probe_year, u.header, list_transform(regexp_extract_all(',' || u.recs[i], ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: CASE WHEN starts_with(x, '"') AND length(x) >= 2 THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM unquoted u, unnest(range(2, len(u.recs) + 1)) AS t(i)
), times AS (
  SELECT probe_year, CASE WHEN list_position(header, 'time') IS NULL THEN NULL WHEN fields[list_position(header, 'time')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'time')] END AS "time" FROM lines
), own AS (
  SELECT probe_year, min(CAST(TRY_CAST("time" AS TIMESTAMPTZ) AS TIMESTAMP)) AS first_time FROM times
  WHERE starts_with("time", lpad(CAST(probe_year AS VARCHAR), 4, '0') || '-') GROUP BY probe_year
)
SELECT (SELECT min(probe_year) FROM own) AS start_year,
       (SELECT first_time FROM own ORDER BY probe_year LIMIT 1) AS first_time
