-- Every person fetch with its result count and whether and why it loads.
WITH shaped AS (
  SELECT fetch_id, run_seq, load_ts, http_status, body,
         CASE WHEN http_status = 200 AND contains(body, 'results') AND json_valid(body) THEN json_type(body) END AS top,
         CASE WHEN http_status = 200 AND contains(body, 'results') AND json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_type(body, '$.results') END AS res_type
  FROM person_responses
), elements AS (
  SELECT s.fetch_id, s.run_seq, s.load_ts, CAST(i AS INTEGER) AS position,
         json_extract(s.body, '$.results[' || i || ']') AS elem
  FROM shaped s, unnest(range(CASE WHEN s.res_type = 'ARRAY' THEN CAST(json_array_length(s.body, '$.results') AS BIGINT) ELSE 0 END)) AS t(i)
), leaves AS (
  SELECT fetch_id, run_seq, load_ts, position,
         json_extract_string(elem, '$.gender') AS gender,
         json_extract_string(elem, '$.name.title') AS name_title,
         json_extract_string(elem, '$.name.first') AS name_first,
         json_extract_string(elem, '$.name.last') AS name_last,
         json_extract_string(elem, '$.location.street.number') AS location_street_number,
         json_extract_string(elem, '$.location.street.name') AS location_street_name,
         json_extract_string(elem, '$.location.city') AS location_city,
         json_extract_string(elem, '$.location.state') AS location_state,
         json_extract_string(elem, '$.location.country') AS location_country,
         json_extract_string(elem, '$.location.postcode') AS location_postcode,
         json_extract_string(elem, '$.location.coordinates.latitude') AS location_coordinates_latitude,
         json_extract_string(elem, '$.location.coordinates.longitude') AS location_coordinates_longitude,
         json_extract_string(elem, '$.location.timezone.offset') AS location_timezone_offset,
         json_extract_string(elem, '$.location.timezone.description') AS location_timezone_description,
         json_extract_string(elem, '$.email') AS email,
         json_extract_string(elem, '$.login.uuid') AS login_uuid,
         json_extract_string(elem, '$.login.username') AS login_username,
         json_extract_string(elem, '$.login.password') AS login_password,
         json_extract_string(elem, '$.login.salt') AS login_salt,
         json_extract_string(elem, '$.login.md5') AS login_md5,
         json_extract_string(elem, '$.login.sha1') AS login_sha1,
         json_extract_string(elem, '$.login.sha256') AS login_sha256,
         json_extract_string(elem, '$.dob.date') AS dob_date,
         json_extract_string(elem, '$.dob.age') AS dob_age,
         json_extract_string(elem, '$.registered.date') AS registered_date,
         json_extract_string(elem, '$.registered.age') AS registered_age,
         json_extract_string(elem, '$.phone') AS phone,
         json_extract_string(elem, '$.cell') AS cell,
         json_extract_string(elem, '$.id.name') AS id_name,
         json_extract_string(elem, '$.id.value') AS id_value,
         json_extract_string(elem, '$.picture.large') AS picture_large,
         json_extract_string(elem, '$.picture.medium') AS picture_medium,
         json_extract_string(elem, '$.picture.thumbnail') AS picture_thumbnail,
         json_extract_string(elem, '$.nat') AS nat,
         json_exists(elem, '$.gender') AS has_gender,
         json_exists(elem, '$.name.title') AS has_name_title,
         json_exists(elem, '$.name.first') AS has_name_first,
         json_exists(elem, '$.name.last') AS has_name_last,
         json_exists(elem, '$.location.street.number') AS has_location_street_number,
         json_exists(elem, '$.location.street.name') AS has_location_street_name,
         json_exists(elem, '$.location.city') AS has_location_city,
         json_exists(elem, '$.location.state') AS has_location_state,
         json_exists(elem, '$.location.country') AS has_location_country,
         json_exists(elem, '$.location.postcode') AS has_location_postcode,
         json_exists(elem, '$.location.coordinates.latitude') AS has_location_coordinates_latitude,
         json_exists(elem, '$.location.coordinates.longitude') AS has_location_coordinates_longitude,
         json_exists(elem, '$.location.timezone.offset') AS has_location_timezone_offset,
         json_exists(elem, '$.location.timezone.description') AS has_location_timezone_description,
         json_exists(elem, '$.email') AS has_email,
         json_exists(elem, '$.login.uuid') AS has_login_uuid,
         json_exists(elem, '$.login.username') AS has_login_username,
         json_exists(elem, '$.login.password') AS has_login_password,
         json_exists(elem, '$.login.salt') AS has_login_salt,
         json_exists(elem, '$.login.md5') AS has_login_md5,
         json_exists(elem, '$.login.sha1') AS has_login_sha1,
         json_exists(elem, '$.login.sha256') AS has_login_sha256,
         json_exists(elem, '$.dob.date') AS has_dob_date,
         json_exists(elem, '$.dob.age') AS has_dob_age,
         json_exists(elem, '$.registered.date') AS has_registered_date,
         json_exists(elem, '$.registered.age') AS has_registered_age,
         json_exists(elem, '$.phone') AS has_phone,
         json_exists(elem, '$.cell') AS has_cell,
         json_exists(elem, '$.id.name') AS has_id_name,
         json_exists(elem, '$.id.value') AS has_id_value,
         json_exists(elem, '$.picture.large') AS has_picture_large,
         json_exists(elem, '$.picture.medium') AS has_picture_medium,
         json_exists(elem, '$.picture.thumbnail') AS has_picture_thumbnail,
         json_exists(elem, '$.nat') AS has_nat
  FROM elements
), per_fetch AS (
  SELECT fetch_id, count(*) AS n,
         (NOT bool_or(has_gender) OR NOT bool_or(has_name_title) OR NOT bool_or(has_name_first) OR NOT bool_or(has_name_last) OR NOT bool_or(has_location_street_number) OR NOT bool_or(has_location_street_name) OR NOT bool_or(has_location_city) OR NOT bool_or(has_location_state) OR NOT bool_or(has_location_country) OR NOT bool_or(has_location_postcode) OR NOT bool_or(has_location_coordinates_latitude) OR NOT bool_or(has_location_coordinates_longitude) OR NOT bool_or(has_location_timezone_offset) OR NOT bool_or(has_location_timezone_description) OR NOT bool_or(has_email) OR NOT bool_or(has_login_uuid) OR NOT bool_or(has_login_username) OR NOT bool_or(has_login_password) OR NOT bool_or(has_login_salt) OR NOT bool_or(has_login_md5) OR NOT bool_or(has_login_sha1) OR NOT bool_or(has_login_sha256) OR NOT bool_or(has_dob_date) OR NOT bool_or(has_dob_age) OR NOT bool_or(has_registered_date) OR NOT bool_or(has_registered_age) OR NOT bool_or(has_phone) OR NOT bool_or(has_cell) OR NOT bool_or(has_id_name) OR NOT bool_or(has_id_value) OR NOT bool_or(has_picture_large) OR NOT bool_or(has_picture_medium) OR NOT bool_or(has_picture_thumbnail) OR NOT bool_or(has_nat)) AS missing,
         bool_or(length(gender) > 255 OR length(name_title) > 255 OR length(name_first) > 255 OR length(name_last) > 255 OR length(location_street_number) > 255 OR length(location_street_name) > 255 OR length(location_city) > 255 OR length(location_state) > 255 OR length(location_country) > 255 OR length(location_postcode) > 255 OR length(location_coordinates_latitude) > 255 OR length(location_coordinates_longitude) > 255 OR length(location_timezone_offset) > 255 OR length(location_timezone_description) > 255 OR length(email) > 255 OR length(login_uuid) > 255 OR length(login_username) > 255 OR length(login_password) > 255 OR length(login_salt) > 255 OR length(login_md5) > 255 OR length(login_sha1) > 255 OR length(login_sha256) > 255 OR length(dob_date) > 255 OR length(dob_age) > 255 OR length(registered_date) > 255 OR length(registered_age) > 255 OR length(phone) > 255 OR length(cell) > 255 OR length(id_name) > 255 OR length(id_value) > 255 OR length(picture_large) > 255 OR length(picture_medium) > 255 OR length(picture_thumbnail) > 255 OR length(nat) > 255) AS too_long,
         count(id_value) <> count(DISTINCT id_value) AS dup
  FROM leaves GROUP BY fetch_id
), outcome AS (
  SELECT s.fetch_id, s.run_seq, CASE WHEN s.res_type = 'ARRAY' THEN CAST(json_array_length(s.body, '$.results') AS INTEGER) END AS results,
    CASE WHEN s.http_status <> 200 THEN 'http_error'
         WHEN NOT contains(s.body, 'results') THEN 'no_marker'
         WHEN coalesce(s.res_type, '') <> 'ARRAY' THEN 'bad_json'
         WHEN json_array_length(s.body, '$.results') = 0 THEN 'empty'
         WHEN p.missing THEN 'missing_field'
         WHEN p.too_long THEN 'too_long'
         WHEN p.dup THEN 'duplicate_key'
         ELSE 'loaded' END AS outcome
  FROM shaped s LEFT JOIN per_fetch p USING (fetch_id)
), loaded AS (
  SELECT l.* FROM leaves l JOIN outcome o USING (fetch_id) WHERE o.outcome = 'loaded'
)
SELECT fetch_id, run_seq, results, outcome FROM outcome
