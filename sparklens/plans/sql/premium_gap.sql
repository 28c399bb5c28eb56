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
          FROM b LEFT JOIN g USING (item_name)),
  m AS (SELECT avg(p) FILTER (WHERE is_premium) AS premium_win_rate, avg(p) FILTER (WHERE NOT is_premium) AS free_win_rate FROM bal WHERE is_premium IS NOT NULL)
  SELECT premium_win_rate, free_win_rate, premium_win_rate - free_win_rate AS gap,
         CASE WHEN premium_win_rate - free_win_rate > 0.03 THEN 'PAY-TO-WIN risk' WHEN premium_win_rate - free_win_rate IS NOT NULL THEN 'roughly fair' END AS verdict FROM m
