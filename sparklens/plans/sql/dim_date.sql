SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day, dayname(date) AS weekday,
  weekofyear(date)::INTEGER AS week FROM (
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
  FROM j)
