SELECT match_id, player_id, CASE WHEN regexp_matches(match_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(match_time, '%Y-%m-%d %H:%M:%S') END AS match_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_equipped, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_equipped, won, match_duration_min
  FROM (SELECT DISTINCT * FROM matches)
