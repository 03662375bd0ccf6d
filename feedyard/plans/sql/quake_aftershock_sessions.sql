-- Sequences of current events per one-degree cell split by gaps over six hours.
WITH fetches AS (
  SELECT fetch_id, run_seq, run_date, load_ts, http_status,
         CASE WHEN http_status = 200 THEN regexp_extract_all(body, '(?:[^"\r\n]|"(?:[^"]|"")*")+') ELSE [] END AS recs
  FROM quake_responses 
), unquoted AS (
  SELECT *, list_transform(regexp_extract_all(',' || recs[1], ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: CASE WHEN starts_with(x, '"') AND length(x) >= 2 THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS header
  FROM fetches
), lines AS (
  SELECT u.fetch_id, u.run_seq, u.run_date, u.load_ts, u.header, i - 1 AS line_no,
         list_transform(regexp_extract_all(',' || u.recs[i], ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: CASE WHEN starts_with(x, '"') AND length(x) >= 2 THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM unquoted u, unnest(range(2, len(u.recs) + 1)) AS t(i)
), records AS (
  SELECT fetch_id, run_seq, run_date, load_ts, line_no,
         CASE WHEN list_position(header, 'time') IS NULL THEN NULL WHEN fields[list_position(header, 'time')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'time')] END AS "time",
         CASE WHEN list_position(header, 'latitude') IS NULL THEN NULL WHEN fields[list_position(header, 'latitude')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'latitude')] END AS "latitude",
         CASE WHEN list_position(header, 'longitude') IS NULL THEN NULL WHEN fields[list_position(header, 'longitude')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'longitude')] END AS "longitude",
         CASE WHEN list_position(header, 'depth') IS NULL THEN NULL WHEN fields[list_position(header, 'depth')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'depth')] END AS "depth",
         CASE WHEN list_position(header, 'mag') IS NULL THEN NULL WHEN fields[list_position(header, 'mag')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'mag')] END AS "mag",
         CASE WHEN list_position(header, 'magType') IS NULL THEN NULL WHEN fields[list_position(header, 'magType')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'magType')] END AS "magType",
         CASE WHEN list_position(header, 'nst') IS NULL THEN NULL WHEN fields[list_position(header, 'nst')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'nst')] END AS "nst",
         CASE WHEN list_position(header, 'gap') IS NULL THEN NULL WHEN fields[list_position(header, 'gap')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'gap')] END AS "gap",
         CASE WHEN list_position(header, 'dmin') IS NULL THEN NULL WHEN fields[list_position(header, 'dmin')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'dmin')] END AS "dmin",
         CASE WHEN list_position(header, 'rms') IS NULL THEN NULL WHEN fields[list_position(header, 'rms')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'rms')] END AS "rms",
         CASE WHEN list_position(header, 'net') IS NULL THEN NULL WHEN fields[list_position(header, 'net')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'net')] END AS "net",
         CASE WHEN list_position(header, 'id') IS NULL THEN NULL WHEN fields[list_position(header, 'id')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'id')] END AS "id",
         CASE WHEN list_position(header, 'updated') IS NULL THEN NULL WHEN fields[list_position(header, 'updated')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'updated')] END AS "updated",
         CASE WHEN list_position(header, 'place') IS NULL THEN NULL WHEN fields[list_position(header, 'place')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'place')] END AS "place",
         CASE WHEN list_position(header, 'type') IS NULL THEN NULL WHEN fields[list_position(header, 'type')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'type')] END AS "type",
         CASE WHEN list_position(header, 'horizontalError') IS NULL THEN NULL WHEN fields[list_position(header, 'horizontalError')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'horizontalError')] END AS "horizontalError",
         CASE WHEN list_position(header, 'depthError') IS NULL THEN NULL WHEN fields[list_position(header, 'depthError')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'depthError')] END AS "depthError",
         CASE WHEN list_position(header, 'magError') IS NULL THEN NULL WHEN fields[list_position(header, 'magError')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'magError')] END AS "magError",
         CASE WHEN list_position(header, 'magNst') IS NULL THEN NULL WHEN fields[list_position(header, 'magNst')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'magNst')] END AS "magNst",
         CASE WHEN list_position(header, 'status') IS NULL THEN NULL WHEN fields[list_position(header, 'status')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'status')] END AS "status",
         CASE WHEN list_position(header, 'locationSource') IS NULL THEN NULL WHEN fields[list_position(header, 'locationSource')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'locationSource')] END AS "locationSource",
         CASE WHEN list_position(header, 'magSource') IS NULL THEN NULL WHEN fields[list_position(header, 'magSource')] IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE fields[list_position(header, 'magSource')] END AS "magSource"
  FROM lines
), per_fetch AS (
  SELECT fetch_id, count(*) AS data_lines,
         count(*) FILTER (WHERE (CASE WHEN "time" IS NOT NULL AND TRY_CAST("time" AS TIMESTAMPTZ) IS NULL THEN 'unparseable' END) IS NOT NULL
      OR (CASE WHEN "latitude" IS NULL THEN NULL WHEN NOT regexp_full_match("latitude", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("latitude" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN "longitude" IS NULL THEN NULL WHEN NOT regexp_full_match("longitude", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("longitude" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN "depth" IS NULL THEN NULL WHEN NOT regexp_full_match("depth", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("depth" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN "mag" IS NULL THEN NULL WHEN NOT regexp_full_match("mag", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("mag" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN length("magType") > 255 THEN 'too_long' END) IS NOT NULL
      OR (CASE WHEN "nst" IS NULL THEN NULL WHEN NOT regexp_full_match("nst", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("nst" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN "gap" IS NULL THEN NULL WHEN NOT regexp_full_match("gap", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("gap" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN "dmin" IS NULL THEN NULL WHEN NOT regexp_full_match("dmin", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("dmin" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN "rms" IS NULL THEN NULL WHEN NOT regexp_full_match("rms", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("rms" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN length("net") > 255 THEN 'too_long' END) IS NOT NULL
      OR (CASE WHEN length("id") > 255 THEN 'too_long' END) IS NOT NULL
      OR (CASE WHEN "updated" IS NOT NULL AND TRY_CAST("updated" AS TIMESTAMPTZ) IS NULL THEN 'unparseable' END) IS NOT NULL
      OR (CASE WHEN length("place") > 255 THEN 'too_long' END) IS NOT NULL
      OR (CASE WHEN length("type") > 255 THEN 'too_long' END) IS NOT NULL
      OR (CASE WHEN "horizontalError" IS NULL THEN NULL WHEN NOT regexp_full_match("horizontalError", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("horizontalError" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN "depthError" IS NULL THEN NULL WHEN NOT regexp_full_match("depthError", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("depthError" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN "magError" IS NULL THEN NULL WHEN NOT regexp_full_match("magError", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("magError" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN "magNst" IS NULL THEN NULL WHEN NOT regexp_full_match("magNst", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("magNst" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) IS NOT NULL
      OR (CASE WHEN length("status") > 255 THEN 'too_long' END) IS NOT NULL
      OR (CASE WHEN length("locationSource") > 255 THEN 'too_long' END) IS NOT NULL
      OR (CASE WHEN length("magSource") > 255 THEN 'too_long' END) IS NOT NULL) AS bad_records,
         count(*) FILTER (WHERE (CASE WHEN "latitude" IS NULL THEN NULL WHEN NOT regexp_full_match("latitude", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("latitude" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "longitude" IS NULL THEN NULL WHEN NOT regexp_full_match("longitude", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("longitude" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "depth" IS NULL THEN NULL WHEN NOT regexp_full_match("depth", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("depth" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "mag" IS NULL THEN NULL WHEN NOT regexp_full_match("mag", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("mag" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "nst" IS NULL THEN NULL WHEN NOT regexp_full_match("nst", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("nst" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "gap" IS NULL THEN NULL WHEN NOT regexp_full_match("gap", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("gap" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "dmin" IS NULL THEN NULL WHEN NOT regexp_full_match("dmin", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("dmin" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "rms" IS NULL THEN NULL WHEN NOT regexp_full_match("rms", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("rms" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "horizontalError" IS NULL THEN NULL WHEN NOT regexp_full_match("horizontalError", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("horizontalError" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "depthError" IS NULL THEN NULL WHEN NOT regexp_full_match("depthError", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("depthError" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "magError" IS NULL THEN NULL WHEN NOT regexp_full_match("magError", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("magError" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable'
      OR (CASE WHEN "magNst" IS NULL THEN NULL WHEN NOT regexp_full_match("magNst", '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 'unparseable' WHEN abs(TRY_CAST("magNst" AS DOUBLE)) > 3.4028235e38 THEN 'out_of_range' END) = 'unparseable') AS bad_numbers,
         count(*) FILTER (WHERE id IS NULL) AS null_ids,
         count(id) - count(DISTINCT id) AS repeated_ids
  FROM records GROUP BY fetch_id
), outcomes AS (
  SELECT u.fetch_id, u.run_seq, u.run_date, u.load_ts, u.http_status, u.header,
         coalesce(p.data_lines, 0) AS data_lines, coalesce(p.bad_numbers, 0) AS bad_numbers,
         len(list_intersect(coalesce(u.header, []), ['time', 'latitude', 'longitude', 'depth', 'mag', 'magType', 'nst', 'gap', 'dmin', 'rms', 'net', 'id', 'updated', 'place', 'type', 'horizontalError', 'depthError', 'magError', 'magNst', 'status', 'locationSource', 'magSource'])) = 22 AS header_ok,
    CASE
      WHEN u.http_status <> 200 THEN 'http_error'
      WHEN coalesce(p.data_lines, 0) = 0 THEN 'empty'
      WHEN len(list_intersect(coalesce(u.header, []), ['time', 'latitude', 'longitude', 'depth', 'mag', 'magType', 'nst', 'gap', 'dmin', 'rms', 'net', 'id', 'updated', 'place', 'type', 'horizontalError', 'depthError', 'magError', 'magNst', 'status', 'locationSource', 'magSource'])) <> 22 OR p.bad_records > 0 THEN 'undecodable'
      WHEN u.run_date < DATE '2000-01-01' OR p.null_ids > 0 OR p.repeated_ids > 0 THEN 'history_only'
      ELSE 'warehouse'
    END AS outcome
  FROM unquoted u LEFT JOIN per_fetch p USING (fetch_id)
), typed AS (
  SELECT r.fetch_id, r.run_seq, r.run_date, r.line_no, o.outcome,
         CAST(TRY_CAST("time" AS TIMESTAMPTZ) AS TIMESTAMP) AS "time",
         CAST(TRY_CAST("latitude" AS DOUBLE) AS FLOAT) AS latitude, CAST(TRY_CAST("longitude" AS DOUBLE) AS FLOAT) AS longitude, CAST(TRY_CAST("depth" AS DOUBLE) AS FLOAT) AS depth, CAST(TRY_CAST("mag" AS DOUBLE) AS FLOAT) AS mag, "magType" AS mag_type, CAST(TRY_CAST("nst" AS DOUBLE) AS FLOAT) AS nst, CAST(TRY_CAST("gap" AS DOUBLE) AS FLOAT) AS gap, CAST(TRY_CAST("dmin" AS DOUBLE) AS FLOAT) AS dmin, CAST(TRY_CAST("rms" AS DOUBLE) AS FLOAT) AS rms, "net" AS net, "id" AS id, CAST(TRY_CAST("updated" AS TIMESTAMPTZ) AS TIMESTAMP) AS "updated", "place" AS place, "type" AS type, CAST(TRY_CAST("horizontalError" AS DOUBLE) AS FLOAT) AS horizontal_error, CAST(TRY_CAST("depthError" AS DOUBLE) AS FLOAT) AS depth_error, CAST(TRY_CAST("magError" AS DOUBLE) AS FLOAT) AS mag_error, CAST(TRY_CAST("magNst" AS DOUBLE) AS FLOAT) AS mag_nst, "status" AS status, "locationSource" AS location_source, "magSource" AS mag_source,
         r.load_ts AS updated_at
  FROM records r JOIN outcomes o USING (fetch_id)
  WHERE o.outcome IN ('history_only', 'warehouse')
), current AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_seq DESC) AS k
    FROM typed WHERE outcome = 'warehouse') WHERE k = 1
)
, c AS (SELECT id, "time", mag, CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon
        FROM current WHERE "time" IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
g AS (SELECT *, CASE WHEN lag("time") OVER w IS NULL OR epoch_us("time") - epoch_us(lag("time") OVER w) > CAST(21600000000 AS BIGINT) THEN 1 ELSE 0 END AS s
      FROM c WINDOW w AS (PARTITION BY cell_lat, cell_lon ORDER BY "time", id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY cell_lat, cell_lon ORDER BY "time", id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT cell_lat, cell_lon, min("time") AS start_time, max("time") AS end_time, count(*) AS events, max(mag) AS max_mag,
       arg_min(id, ("time", id)) AS first_id
FROM n GROUP BY cell_lat, cell_lon, sid
