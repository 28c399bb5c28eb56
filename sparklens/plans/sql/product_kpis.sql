WITH 
  per AS (SELECT item_equipped AS item_name, count(*) AS n, sum(won) AS wins FROM (SELECT match_id, player_id, CASE WHEN regexp_matches(match_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(match_time, '%Y-%m-%d %H:%M:%S') END AS match_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_equipped, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_equipped, won, match_duration_min
  FROM (SELECT DISTINCT * FROM matches)) GROUP BY 1),
  b AS (SELECT item_name, n, wins, wins::DOUBLE / n AS p,
               (wins::DOUBLE / n + 1.959963984540054*1.959963984540054 / (2 * n) - 1.959963984540054 * sqrt((wins::DOUBLE / n) * (1 - wins::DOUBLE / n) / n + 1.959963984540054*1.959963984540054 / (4.0 * n * n))) / (1 + 1.959963984540054*1.959963984540054 / n) AS lo,
               (wins::DOUBLE / n + 1.959963984540054*1.959963984540054 / (2 * n) + 1.959963984540054 * sqrt((wins::DOUBLE / n) * (1 - wins::DOUBLE / n) / n + 1.959963984540054*1.959963984540054 / (4.0 * n * n))) / (1 + 1.959963984540054*1.959963984540054 / n) AS hi
        FROM per),
  g AS (SELECT * FROM (SELECT array_to_string(list_transform(regexp_extract_all(regexp_replace(item_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_name, is_premium,
               row_number() OVER (PARTITION BY array_to_string(list_transform(regexp_extract_all(regexp_replace(item_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM gear)) WHERE rn = 1),
  bal AS (SELECT b.*, g.is_premium, CASE WHEN lo > 0.5 AND p >= 0.55 THEN 'OVERPOWERED' WHEN hi < 0.5 AND p <= 0.45 THEN 'UNDERPOWERED'
               WHEN lo > 0.5 OR hi < 0.5 THEN 'skewed (sig., small)' ELSE 'balanced' END AS verdict
          FROM b LEFT JOIN g USING (item_name))
  SELECT (SELECT avg(is_payer) * 100 FROM (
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
  FROM (SELECT DISTINCT * FROM sessions)) GROUP BY 1) l ON p.player_id = l.player_id)) AS payer_pct,
         (SELECT avg(CASE WHEN last_active_day >= 1 THEN 1.0 ELSE 0.0 END) * 100 FROM (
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
  FROM (SELECT DISTINCT * FROM sessions)) GROUP BY 1) l ON p.player_id = l.player_id)) AS d1_pct,
         (SELECT avg(CASE WHEN last_active_day >= 7 THEN 1.0 ELSE 0.0 END) * 100 FROM (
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
  FROM (SELECT DISTINCT * FROM sessions)) GROUP BY 1) l ON p.player_id = l.player_id)) AS d7_pct,
         (SELECT avg(sink_recovery_pct) FROM (
  WITH led AS (SELECT txn_time::DATE AS date, sum(CASE WHEN flow = 'source' THEN amount END) AS f, sum(CASE WHEN flow = 'sink' THEN amount END) AS s
               FROM (SELECT txn_id, player_id, CASE WHEN regexp_matches(txn_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(txn_time, '%Y-%m-%d %H:%M:%S') END AS txn_time, txn_type, flow, amount FROM (SELECT DISTINCT * FROM coin_txns)) WHERE txn_time IS NOT NULL GROUP BY 1),
       dau AS (SELECT session_time::DATE AS date, count(DISTINCT player_id) AS dau FROM (SELECT player_id, day_since_install, CASE WHEN duration_min >= 0 THEN duration_min END AS duration_min,
       COALESCE(CASE WHEN regexp_matches(session_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(session_time, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(session_time, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2} [AaPp][Mm]$') THEN try_strptime(session_time, '%m/%d/%Y %I:%M %p') END) AS session_time
  FROM (SELECT DISTINCT * FROM sessions)) WHERE session_time IS NOT NULL GROUP BY 1),
       mat AS (SELECT match_time::DATE AS date, count(*) AS n FROM (SELECT match_id, player_id, CASE WHEN regexp_matches(match_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(match_time, '%Y-%m-%d %H:%M:%S') END AS match_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_equipped, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_equipped, won, match_duration_min
  FROM (SELECT DISTINCT * FROM matches)) WHERE match_time IS NOT NULL GROUP BY 1),
       rev AS (SELECT purchase_time::DATE AS date, sum(usd_amount::DECIMAL(38,10)) AS r FROM (SELECT purchase_id, player_id, CASE WHEN regexp_matches(purchase_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') END AS purchase_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_name, payment_type, usd_amount
  FROM (SELECT DISTINCT * FROM purchases))
               WHERE purchase_time IS NOT NULL AND usd_amount IS NOT NULL GROUP BY 1),
       days AS (SELECT date FROM led UNION SELECT date FROM dau UNION SELECT date FROM mat UNION SELECT date FROM rev),
       j AS (SELECT d.date, COALESCE(led.f, 0)::BIGINT AS faucet_coins, COALESCE(led.s, 0)::BIGINT AS sink_coins,
                    COALESCE(dau.dau, 0)::BIGINT AS dau, COALESCE(mat.n, 0)::BIGINT AS matches,
                    round_even((COALESCE(rev.r, 0))::DOUBLE, 2) AS revenue_usd
             FROM days d LEFT JOIN led USING (date) LEFT JOIN dau USING (date) LEFT JOIN mat USING (date) LEFT JOIN rev USING (date))
  SELECT date, faucet_coins, sink_coins, dau, matches, revenue_usd, faucet_coins + sink_coins AS net_coins,
         (sum(faucet_coins + sink_coins) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cum_net_coins,
         CASE WHEN faucet_coins <> 0 THEN round_even((-sink_coins::DOUBLE / faucet_coins * 100)::DOUBLE, 1) END AS sink_recovery_pct
  FROM j)) AS mean_daily_recovery_pct,
         (SELECT COALESCE(sum(revenue_usd), 0.0) FROM (
  WITH led AS (SELECT txn_time::DATE AS date, sum(CASE WHEN flow = 'source' THEN amount END) AS f, sum(CASE WHEN flow = 'sink' THEN amount END) AS s
               FROM (SELECT txn_id, player_id, CASE WHEN regexp_matches(txn_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(txn_time, '%Y-%m-%d %H:%M:%S') END AS txn_time, txn_type, flow, amount FROM (SELECT DISTINCT * FROM coin_txns)) WHERE txn_time IS NOT NULL GROUP BY 1),
       dau AS (SELECT session_time::DATE AS date, count(DISTINCT player_id) AS dau FROM (SELECT player_id, day_since_install, CASE WHEN duration_min >= 0 THEN duration_min END AS duration_min,
       COALESCE(CASE WHEN regexp_matches(session_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(session_time, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(session_time, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2} [AaPp][Mm]$') THEN try_strptime(session_time, '%m/%d/%Y %I:%M %p') END) AS session_time
  FROM (SELECT DISTINCT * FROM sessions)) WHERE session_time IS NOT NULL GROUP BY 1),
       mat AS (SELECT match_time::DATE AS date, count(*) AS n FROM (SELECT match_id, player_id, CASE WHEN regexp_matches(match_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(match_time, '%Y-%m-%d %H:%M:%S') END AS match_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_equipped, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_equipped, won, match_duration_min
  FROM (SELECT DISTINCT * FROM matches)) WHERE match_time IS NOT NULL GROUP BY 1),
       rev AS (SELECT purchase_time::DATE AS date, sum(usd_amount::DECIMAL(38,10)) AS r FROM (SELECT purchase_id, player_id, CASE WHEN regexp_matches(purchase_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') END AS purchase_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_name, payment_type, usd_amount
  FROM (SELECT DISTINCT * FROM purchases))
               WHERE purchase_time IS NOT NULL AND usd_amount IS NOT NULL GROUP BY 1),
       days AS (SELECT date FROM led UNION SELECT date FROM dau UNION SELECT date FROM mat UNION SELECT date FROM rev),
       j AS (SELECT d.date, COALESCE(led.f, 0)::BIGINT AS faucet_coins, COALESCE(led.s, 0)::BIGINT AS sink_coins,
                    COALESCE(dau.dau, 0)::BIGINT AS dau, COALESCE(mat.n, 0)::BIGINT AS matches,
                    round_even((COALESCE(rev.r, 0))::DOUBLE, 2) AS revenue_usd
             FROM days d LEFT JOIN led USING (date) LEFT JOIN dau USING (date) LEFT JOIN mat USING (date) LEFT JOIN rev USING (date))
  SELECT date, faucet_coins, sink_coins, dau, matches, revenue_usd, faucet_coins + sink_coins AS net_coins,
         (sum(faucet_coins + sink_coins) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cum_net_coins,
         CASE WHEN faucet_coins <> 0 THEN round_even((-sink_coins::DOUBLE / faucet_coins * 100)::DOUBLE, 1) END AS sink_recovery_pct
  FROM j)) AS revenue_usd,
         (SELECT count(*) FROM bal WHERE verdict = 'OVERPOWERED') AS overpowered_items
