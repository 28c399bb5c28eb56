SELECT purchase_id, player_id, CASE WHEN regexp_matches(purchase_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(purchase_time, '%Y-%m-%d %H:%M:%S') END AS purchase_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_name, payment_type, usd_amount
  FROM (SELECT DISTINCT * FROM purchases)
