SELECT 'reps' AS table_name, ((SELECT count(*) FROM reps) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reps)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM reps) - (SELECT count(*) FROM (SELECT DISTINCT rep_id FROM reps)))::BIGINT AS duplicate_keys UNION ALL SELECT 'hcps' AS table_name, ((SELECT count(*) FROM hcps) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hcps)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM hcps) - (SELECT count(*) FROM (SELECT DISTINCT hcp_id FROM hcps)))::BIGINT AS duplicate_keys UNION ALL SELECT 'calls' AS table_name, ((SELECT count(*) FROM calls) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calls)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM calls) - (SELECT count(*) FROM (SELECT DISTINCT call_id FROM calls)))::BIGINT AS duplicate_keys UNION ALL SELECT 'prescriptions' AS table_name, ((SELECT count(*) FROM prescriptions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prescriptions)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM prescriptions) - (SELECT count(*) FROM (SELECT DISTINCT script_id FROM prescriptions)))::BIGINT AS duplicate_keys UNION ALL SELECT 'players' AS table_name, ((SELECT count(*) FROM players) - (SELECT count(*) FROM (SELECT DISTINCT * FROM players)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM players) - (SELECT count(*) FROM (SELECT DISTINCT player_id FROM players)))::BIGINT AS duplicate_keys UNION ALL SELECT 'sessions' AS table_name, ((SELECT count(*) FROM sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions)))::BIGINT AS duplicate_rows, NULL::BIGINT AS duplicate_keys UNION ALL SELECT 'matches' AS table_name, ((SELECT count(*) FROM matches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM matches)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM matches) - (SELECT count(*) FROM (SELECT DISTINCT match_id FROM matches)))::BIGINT AS duplicate_keys UNION ALL SELECT 'coin_txns' AS table_name, ((SELECT count(*) FROM coin_txns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coin_txns)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM coin_txns) - (SELECT count(*) FROM (SELECT DISTINCT txn_id FROM coin_txns)))::BIGINT AS duplicate_keys UNION ALL SELECT 'purchases' AS table_name, ((SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT purchase_id FROM purchases)))::BIGINT AS duplicate_keys UNION ALL SELECT 'gear' AS table_name, ((SELECT count(*) FROM gear) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gear)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM gear) - (SELECT count(*) FROM (SELECT DISTINCT item_name FROM gear)))::BIGINT AS duplicate_keys UNION ALL SELECT 'index_monthly' AS table_name, ((SELECT count(*) FROM index_monthly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM index_monthly)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM index_monthly) - (SELECT count(*) FROM (SELECT DISTINCT index_code FROM index_monthly)))::BIGINT AS duplicate_keys UNION ALL SELECT 'vol_daily' AS table_name, ((SELECT count(*) FROM vol_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vol_daily)))::BIGINT AS duplicate_rows, ((SELECT count(*) FROM vol_daily) - (SELECT count(*) FROM (SELECT DISTINCT index_code FROM vol_daily)))::BIGINT AS duplicate_keys
