WITH m AS (
SELECT match_id, player_id, CASE WHEN regexp_matches(match_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(match_time, '%Y-%m-%d %H:%M:%S') END AS match_time, array_to_string(list_transform(regexp_extract_all(regexp_replace(item_equipped, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS item_equipped, won, match_duration_min
  FROM (SELECT DISTINCT * FROM matches)
),
daily AS (SELECT item_equipped AS item_name, match_time::DATE AS date, count(*) AS n, sum(won) AS w FROM m WHERE match_time IS NOT NULL GROUP BY ALL),
running AS (SELECT item_name, date, (sum(n) OVER upto)::BIGINT AS matches, (sum(w) OVER upto)::BIGINT AS wins FROM daily
            WINDOW upto AS (PARTITION BY item_name ORDER BY date)),
evidence AS (SELECT *, wins / matches AS win_rate, matches * ln(2) + lgamma(wins + 1) + lgamma(matches - wins + 1) - lgamma(matches + 2) AS e FROM running),
tested AS (SELECT *, least(1.0, exp(-max(e) OVER (PARTITION BY item_name ORDER BY date))) AS p FROM evidence)
SELECT item_name, date, matches, wins, win_rate, CASE WHEN p < 1e-300 THEN 0 ELSE p END AS p_value,
       CASE WHEN p > 0.05 THEN 'balanced' WHEN win_rate >= 0.55 THEN 'OVERPOWERED' WHEN win_rate <= 0.45 THEN 'UNDERPOWERED' ELSE 'skewed (sig., small)' END AS verdict
FROM tested
