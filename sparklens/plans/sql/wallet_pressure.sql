SELECT count(*) AS players, median(net)::DOUBLE AS median_net, avg(CASE WHEN net > 0 THEN 1.0 ELSE 0.0 END) AS share_positive
  FROM (SELECT player_id, sum(amount) AS net FROM (SELECT txn_id, player_id, CASE WHEN regexp_matches(txn_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(txn_time, '%Y-%m-%d %H:%M:%S') END AS txn_time, txn_type, flow, amount FROM (SELECT DISTINCT * FROM coin_txns)) WHERE txn_time IS NOT NULL GROUP BY 1)
