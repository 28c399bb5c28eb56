SELECT p.player_id, p.install_date, p.platform, p.country, p.acquisition_channel, e.is_payer, e.early_sessions, e.early_matches, e.early_playmin,
         round_even((COALESCE(u.usd, 0))::DOUBLE, 2) AS lifetime_usd, COALESCE(l.last, 0)::BIGINT AS last_active_day
  FROM (SELECT player_id, CASE WHEN regexp_matches(install_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(install_date, '%Y-%m-%d %H:%M:%S') END AS install_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(platform, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS platform,
       COALESCE(country, 'unknown') AS country, COALESCE(acquisition_channel, 'unknown') AS acquisition_channel
  FROM (SELECT DISTINCT * FROM players)) p LEFT JOIN (
  SELECT p.player_id, COALESCE(s.es, 0)::BIGINT AS early_sessions, COALESCE(s.pm, 0)::DOUBLE AS early_playmin,
         COALESCE(m.em, 0)::BIGINT AS early_matches, p.platform, p.acquisition_channel,
         CASE WHEN pay.player_id IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS is_payer
  FROM (SELECT player_id, CASE WHEN regexp_matches(install_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(install_date, '%Y-%m-%d %H:%M:%S') END AS install_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(platform, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS platform,
       COALESCE(country, 'unknown') AS country, COALESCE(acquisition_channel, 'unknown') AS acquisition_channel
  FROM (SELECT DISTINCT * FROM players)) p
  LEFT JOIN (SELECT player_id, count(*) AS es, sum(duration_min) AS pm FROM (SELECT player_id, day_since_install, CASE WHEN duration_min >= 0 THEN duration_min END AS duration_min,
       COALESCE(CASE WHEN regexp_matches(session_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(session_time, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(session_time, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2} [AaPp][Mm]$') THEN try_strptime(session_time, '%m/%d/%Y %I:%M %p') END) AS session_time
  FROM (SELECT DISTINCT * FROM sessions)) WHERE day_since_install <= 3 GROUP BY player_id) s ON p.player_id = s.player_id
  LEFT JOIN (SELECT m.player_id, count(*) AS em FROM (SELECT match_id, player_id, CASE WHEN regexp_matches(match_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(match_time, '%Y-%m-%d %H:%M:%S') END AS match_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_equipped, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_equipped, won, match_duration_min
  FROM (SELECT DISTINCT * FROM matches)) m JOIN (SELECT player_id, CASE WHEN regexp_matches(install_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(install_date, '%Y-%m-%d %H:%M:%S') END AS install_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(platform, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS platform,
       COALESCE(country, 'unknown') AS country, COALESCE(acquisition_channel, 'unknown') AS acquisition_channel
  FROM (SELECT DISTINCT * FROM players)) i ON m.player_id = i.player_id
             WHERE m.match_time IS NOT NULL AND i.install_date IS NOT NULL
               AND floor(epoch_us(m.match_time - i.install_date) / 86400000000.0) <= 3
             GROUP BY m.player_id) m ON p.player_id = m.player_id
  LEFT JOIN (SELECT DISTINCT player_id FROM (SELECT purchase_id, player_id, CASE WHEN regexp_matches(purchase_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') END AS purchase_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_name, payment_type, usd_amount
  FROM (SELECT DISTINCT * FROM purchases))) pay ON p.player_id = pay.player_id) e ON p.player_id = e.player_id
  LEFT JOIN (SELECT player_id, sum(usd_amount::DECIMAL(38,10)) AS usd FROM (SELECT purchase_id, player_id, CASE WHEN regexp_matches(purchase_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') END AS purchase_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_name, payment_type, usd_amount
  FROM (SELECT DISTINCT * FROM purchases)) GROUP BY 1) u ON p.player_id = u.player_id
  LEFT JOIN (SELECT player_id, max(day_since_install) AS last FROM (SELECT player_id, day_since_install, CASE WHEN duration_min >= 0 THEN duration_min END AS duration_min,
       COALESCE(CASE WHEN regexp_matches(session_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(session_time, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(session_time, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2} [AaPp][Mm]$') THEN try_strptime(session_time, '%m/%d/%Y %I:%M %p') END) AS session_time
  FROM (SELECT DISTINCT * FROM sessions)) GROUP BY 1) l ON p.player_id = l.player_id
