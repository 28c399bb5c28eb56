WITH p AS (
SELECT player_id, CASE WHEN regexp_matches(install_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(install_date, '%Y-%m-%d %H:%M:%S') END AS install_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(platform, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS platform,
       COALESCE(country, 'unknown') AS country, COALESCE(acquisition_channel, 'unknown') AS acquisition_channel
  FROM (SELECT DISTINCT * FROM players)
),
s AS (
SELECT player_id, day_since_install, CASE WHEN duration_min >= 0 THEN duration_min END AS duration_min,
       COALESCE(CASE WHEN regexp_matches(session_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(session_time, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(session_time, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2} [AaPp][Mm]$') THEN try_strptime(session_time, '%m/%d/%Y %I:%M %p') END) AS session_time
  FROM (SELECT DISTINCT * FROM sessions)
),
m AS (
SELECT match_id, player_id, CASE WHEN regexp_matches(match_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(match_time, '%Y-%m-%d %H:%M:%S') END AS match_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_equipped, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_equipped, won, match_duration_min
  FROM (SELECT DISTINCT * FROM matches)
),
b AS (
SELECT purchase_id, player_id, CASE WHEN regexp_matches(purchase_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') END AS purchase_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_name, payment_type, usd_amount
  FROM (SELECT DISTINCT * FROM purchases)
),
step1 AS (SELECT player_id, install_date AS install, install_date AS t FROM p WHERE install_date IS NOT NULL),
step2 AS (SELECT DISTINCT player_id, install, match_time AS t FROM step1 JOIN m USING (player_id)
          WHERE match_time BETWEEN t AND t + INTERVAL 7 DAY),
step3 AS (SELECT DISTINCT player_id, install, session_time AS t FROM step2 JOIN s USING (player_id)
          WHERE day_since_install >= 1 AND session_time BETWEEN t AND t + INTERVAL 7 DAY),
step4 AS (SELECT DISTINCT player_id, install, purchase_time AS t FROM step3 JOIN b USING (player_id)
          WHERE purchase_time BETWEEN t AND t + INTERVAL 7 DAY),
reached AS (SELECT 1 AS step_order, * FROM step1 UNION ALL SELECT 2, * FROM step2 UNION ALL SELECT 3, * FROM step3 UNION ALL SELECT 4, * FROM step4),
firsts AS (SELECT step_order, player_id, epoch(min(t) - min(install)) / 3600 AS hours FROM reached GROUP BY ALL),
counts AS (SELECT step_order, step, count(player_id) AS players, median(hours) AS median_hours
           FROM (VALUES (1, 'Installed'), (2, 'Played a match'), (3, 'Returned'), (4, 'Paid')) AS names(step_order, step) LEFT JOIN firsts USING (step_order)
           GROUP BY ALL)
SELECT step_order, step, players, 100 * players / nullif(first_value(players) OVER (ORDER BY step_order), 0) AS pct_of_installs,
       100 * players / nullif(lag(players) OVER (ORDER BY step_order), 0) AS pct_of_previous, median_hours
FROM counts
