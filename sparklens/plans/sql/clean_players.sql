SELECT player_id, CASE WHEN regexp_matches(install_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(install_date, '%Y-%m-%d %H:%M:%S') END AS install_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(platform, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS platform,
       COALESCE(country, 'unknown') AS country, COALESCE(acquisition_channel, 'unknown') AS acquisition_channel
  FROM (SELECT DISTINCT * FROM players)
