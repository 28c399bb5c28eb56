SELECT d.day::INTEGER AS day, COALESCE(a.n, 0)::BIGINT AS players_active,
         COALESCE(a.n, 0)::DOUBLE / (SELECT count(DISTINCT player_id) FROM (SELECT player_id, CASE WHEN regexp_matches(install_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(install_date, '%Y-%m-%d %H:%M:%S') END AS install_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(platform, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS platform,
       COALESCE(country, 'unknown') AS country, COALESCE(acquisition_channel, 'unknown') AS acquisition_channel
  FROM (SELECT DISTINCT * FROM players))) AS retention
  FROM range(0, 31) d(day) LEFT JOIN (SELECT day_since_install AS day, count(DISTINCT player_id) AS n FROM (SELECT player_id, day_since_install, CASE WHEN duration_min >= 0 THEN duration_min END AS duration_min,
       COALESCE(CASE WHEN regexp_matches(session_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(session_time, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(session_time, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2} [AaPp][Mm]$') THEN try_strptime(session_time, '%m/%d/%Y %I:%M %p') END) AS session_time
  FROM (SELECT DISTINCT * FROM sessions)) GROUP BY 1) a ON d.day = a.day
