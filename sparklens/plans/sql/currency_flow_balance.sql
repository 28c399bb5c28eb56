SELECT *, CASE WHEN source_total <> 0 THEN abs(sink_total)::DOUBLE / source_total END AS recovery_ratio,
         CASE WHEN net_total > 0 THEN 'INFLATION' ELSE 'DEFLATION' END AS regime
  FROM (SELECT COALESCE(sum(CASE WHEN flow = 'source' THEN amount END), 0)::BIGINT AS source_total,
               COALESCE(sum(CASE WHEN flow = 'sink' THEN amount END), 0)::BIGINT AS sink_total, COALESCE(sum(amount), 0)::BIGINT AS net_total
        FROM (SELECT txn_id, player_id, CASE WHEN regexp_matches(txn_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(txn_time, '%Y-%m-%d %H:%M:%S') END AS txn_time, txn_type, flow, amount FROM (SELECT DISTINCT * FROM coin_txns)) WHERE txn_time IS NOT NULL)
