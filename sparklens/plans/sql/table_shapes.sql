SELECT 'reps' AS table_name, (SELECT count(*) FROM reps) AS n_rows, 5::INTEGER AS n_columns, ['rep_id', 'rep_name', 'region_id', 'tenure_years', 'email'] AS column_names UNION ALL SELECT 'hcps' AS table_name, (SELECT count(*) FROM hcps) AS n_rows, 6::INTEGER AS n_columns, ['hcp_id', 'hcp_name', 'specialty', 'region_id', 'potential_score', 'decile'] AS column_names UNION ALL SELECT 'calls' AS table_name, (SELECT count(*) FROM calls) AS n_rows, 6::INTEGER AS n_columns, ['call_id', 'rep_id', 'hcp_id', 'call_date', 'call_type', 'duration_min'] AS column_names UNION ALL SELECT 'prescriptions' AS table_name, (SELECT count(*) FROM prescriptions) AS n_rows, 5::INTEGER AS n_columns, ['script_id', 'hcp_id', 'product_id', 'month', 'script_count'] AS column_names UNION ALL SELECT 'players' AS table_name, (SELECT count(*) FROM players) AS n_rows, 5::INTEGER AS n_columns, ['player_id', 'install_date', 'platform', 'country', 'acquisition_channel'] AS column_names UNION ALL SELECT 'sessions' AS table_name, (SELECT count(*) FROM sessions) AS n_rows, 4::INTEGER AS n_columns, ['player_id', 'day_since_install', 'duration_min', 'session_time'] AS column_names UNION ALL SELECT 'matches' AS table_name, (SELECT count(*) FROM matches) AS n_rows, 6::INTEGER AS n_columns, ['match_id', 'player_id', 'match_time', 'item_equipped', 'won', 'match_duration_min'] AS column_names UNION ALL SELECT 'coin_txns' AS table_name, (SELECT count(*) FROM coin_txns) AS n_rows, 6::INTEGER AS n_columns, ['txn_id', 'player_id', 'txn_time', 'txn_type', 'flow', 'amount'] AS column_names UNION ALL SELECT 'purchases' AS table_name, (SELECT count(*) FROM purchases) AS n_rows, 6::INTEGER AS n_columns, ['purchase_id', 'player_id', 'purchase_time', 'item_name', 'payment_type', 'usd_amount'] AS column_names UNION ALL SELECT 'gear' AS table_name, (SELECT count(*) FROM gear) AS n_rows, 5::INTEGER AS n_columns, ['item_name', 'slot', 'base_price_soft', 'design_power', 'is_premium'] AS column_names UNION ALL SELECT 'index_monthly' AS table_name, (SELECT count(*) FROM index_monthly) AS n_rows, 11::INTEGER AS n_columns, ['index_code', 'date', 'sp500', 'dividend', 'earnings', 'consumer_price_index', 'long_interest_rate', 'real_price', 'real_dividend', 'real_earnings', 'pe10'] AS column_names UNION ALL SELECT 'vol_daily' AS table_name, (SELECT count(*) FROM vol_daily) AS n_rows, 6::INTEGER AS n_columns, ['index_code', 'date', 'open', 'high', 'low', 'close'] AS column_names
