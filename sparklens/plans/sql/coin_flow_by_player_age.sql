WITH ledger AS (
SELECT txn_id, player_id, CASE WHEN regexp_matches(txn_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(txn_time, '%Y-%m-%d %H:%M:%S') END AS txn_time, txn_type, flow, amount FROM (SELECT DISTINCT * FROM coin_txns)
),
installs AS (
SELECT player_id, CASE WHEN regexp_matches(install_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(install_date, '%Y-%m-%d %H:%M:%S') END AS install_date, array_to_string(list_transform(regexp_extract_all(regexp_replace(platform, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '') AS platform,
       COALESCE(country, 'unknown') AS country, COALESCE(acquisition_channel, 'unknown') AS acquisition_channel
  FROM (SELECT DISTINCT * FROM players)
)
SELECT floor((epoch_us(txn_time) - epoch_us(install_date)) / (7 * 86400000000))::BIGINT AS age_week,
       count(DISTINCT player_id) AS players,
       coalesce(sum(amount) FILTER (flow = 'source'), 0)::BIGINT AS faucet_coins,
       coalesce(sum(amount) FILTER (flow = 'sink'), 0)::BIGINT AS sink_coins,
       sum(amount)::BIGINT AS net_coins,
       sum(amount) / nullif(count(DISTINCT player_id), 0) AS net_per_player,
       abs(coalesce(sum(amount) FILTER (flow = 'sink'), 0)) / nullif(sum(amount) FILTER (flow = 'source'), 0) AS recovery_ratio
FROM ledger LEFT JOIN installs USING (player_id)
WHERE txn_time IS NOT NULL
GROUP BY age_week
