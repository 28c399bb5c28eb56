SELECT row_number() OVER (ORDER BY final_wallet DESC, player_id)::INTEGER AS rank, player_id, n_txns, peak_wallet, final_wallet FROM (
    SELECT player_id, count(*) AS n_txns, max(b) AS peak_wallet, sum(amount)::BIGINT AS final_wallet FROM (
      SELECT player_id, amount, sum(amount) OVER (PARTITION BY player_id ORDER BY txn_time, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
      FROM (SELECT txn_id, player_id, CASE WHEN regexp_matches(txn_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(txn_time, '%Y-%m-%d %H:%M:%S') END AS txn_time, txn_type, flow, amount FROM (SELECT DISTINCT * FROM coin_txns)) WHERE txn_time IS NOT NULL) GROUP BY 1)
  QUALIFY rank <= 8
