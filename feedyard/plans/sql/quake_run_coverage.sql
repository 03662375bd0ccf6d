-- Every day from the first to the last run date, its fetch window and what was landed.
WITH per_day AS (
  SELECT run_date, count(*) AS fetches,
         count(*) FILTER (WHERE http_status = 200) AS ok_fetches,
         sum(CASE WHEN http_status = 200
                  THEN greatest(len(regexp_extract_all(body, '(?:[^"\r\n]|"(?:[^"]|"")*")+')) - 1, 0)
                  ELSE 0 END) AS data_lines,
         max(run_seq) AS last_run_seq
  FROM quake_responses GROUP BY run_date
), days AS (
  SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
  FROM quake_responses
)
SELECT d.run_date, CAST(d.run_date - INTERVAL 2 DAY AS DATE) AS window_start,
       CAST(d.run_date - INTERVAL 1 DAY AS DATE) AS window_end,
       coalesce(p.fetches, 0) AS fetches, coalesce(p.ok_fetches, 0) AS ok_fetches,
       CAST(coalesce(p.data_lines, 0) AS BIGINT) AS data_lines, p.last_run_seq
FROM days d LEFT JOIN per_day p USING (run_date)
