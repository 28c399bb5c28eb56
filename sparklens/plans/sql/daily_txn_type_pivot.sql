SELECT txn_time::DATE AS date, COALESCE(sum(amount) FILTER (WHERE txn_type = 'quest_reward'), 0)::BIGINT AS quest_reward, COALESCE(sum(amount) FILTER (WHERE txn_type = 'daily_login'), 0)::BIGINT AS daily_login, COALESCE(sum(amount) FILTER (WHERE txn_type = 'match_reward'), 0)::BIGINT AS match_reward, COALESCE(sum(amount) FILTER (WHERE txn_type = 'achievement'), 0)::BIGINT AS achievement, COALESCE(sum(amount) FILTER (WHERE txn_type = 'item_purchase'), 0)::BIGINT AS item_purchase, COALESCE(sum(amount) FILTER (WHERE txn_type = 'upgrade'), 0)::BIGINT AS upgrade, COALESCE(sum(amount) FILTER (WHERE txn_type = 'gacha_pull'), 0)::BIGINT AS gacha_pull, COALESCE(sum(amount) FILTER (WHERE txn_type = 'repair'), 0)::BIGINT AS repair,
         sum(amount)::BIGINT AS total
  FROM (SELECT txn_id, player_id, CASE WHEN regexp_matches(txn_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(txn_time, '%Y-%m-%d %H:%M:%S') END AS txn_time, txn_type, flow, amount FROM (SELECT DISTINCT * FROM coin_txns)) WHERE txn_time IS NOT NULL GROUP BY 1
