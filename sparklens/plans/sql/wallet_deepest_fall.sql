WITH wallet AS (
SELECT txn_id, player_id, txn_time, amount, (sum(amount) OVER (PARTITION BY player_id ORDER BY txn_time, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS wallet_balance
  FROM (SELECT txn_id, player_id, CASE WHEN regexp_matches(txn_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(txn_time, '%Y-%m-%d %H:%M:%S') END AS txn_time, txn_type, flow, amount FROM (SELECT DISTINCT * FROM coin_txns)) WHERE txn_time IS NOT NULL
),
fallen AS (
  SELECT *, greatest(0, max(wallet_balance) OVER (PARTITION BY player_id ORDER BY txn_time, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak
  FROM wallet),
deepest AS (
  SELECT *, peak - wallet_balance AS fall FROM fallen
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY peak - wallet_balance DESC, txn_time, txn_id) = 1)
SELECT player_id, fall::BIGINT AS deepest_fall,
       CASE WHEN fall > 0 THEN peak END::BIGINT AS peak_balance,
       CASE WHEN fall > 0 THEN wallet_balance END AS trough_balance,
       CASE WHEN fall > 0 THEN txn_time END AS trough_time
FROM deepest
