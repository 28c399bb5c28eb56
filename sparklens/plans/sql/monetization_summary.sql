SELECT installs, payers, payers::DOUBLE / NULLIF(installs, 0) AS payer_rate, revenue_usd, revenue_usd / NULLIF(installs, 0) AS arpu, revenue_usd / NULLIF(payers, 0) AS arppu
  FROM (SELECT (SELECT count(DISTINCT player_id) FROM (SELECT player_id, CASE WHEN regexp_matches(install_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(install_date, '%Y-%m-%d %H:%M:%S') END AS install_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(platform, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS platform,
       COALESCE(country, 'unknown') AS country, COALESCE(acquisition_channel, 'unknown') AS acquisition_channel
  FROM (SELECT DISTINCT * FROM players))) AS installs, count(DISTINCT player_id) AS payers,
               COALESCE(sum(usd_amount::DECIMAL(38,10)), 0)::DOUBLE AS revenue_usd FROM (SELECT purchase_id, player_id, CASE WHEN regexp_matches(purchase_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') END AS purchase_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_name, payment_type, usd_amount
  FROM (SELECT DISTINCT * FROM purchases)))
