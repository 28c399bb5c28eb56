SELECT 'reps' AS table_name, 'rep_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rep_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(rep_id, '^\s*$')) AS blank_count FROM reps UNION ALL SELECT 'reps' AS table_name, 'rep_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rep_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(rep_name, '^\s*$')) AS blank_count FROM reps UNION ALL SELECT 'reps' AS table_name, 'region_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(region_id, '^\s*$')) AS blank_count FROM reps UNION ALL SELECT 'reps' AS table_name, 'tenure_years' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tenure_years IS NULL) AS null_count, 0::BIGINT AS blank_count FROM reps UNION ALL SELECT 'reps' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(email, '^\s*$')) AS blank_count FROM reps UNION ALL SELECT 'hcps' AS table_name, 'hcp_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hcp_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(hcp_id, '^\s*$')) AS blank_count FROM hcps UNION ALL SELECT 'hcps' AS table_name, 'hcp_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hcp_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(hcp_name, '^\s*$')) AS blank_count FROM hcps UNION ALL SELECT 'hcps' AS table_name, 'specialty' AS column_name, count(*) AS rows, count(*) FILTER (WHERE specialty IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(specialty, '^\s*$')) AS blank_count FROM hcps UNION ALL SELECT 'hcps' AS table_name, 'region_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(region_id, '^\s*$')) AS blank_count FROM hcps UNION ALL SELECT 'hcps' AS table_name, 'potential_score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE potential_score IS NULL) AS null_count, 0::BIGINT AS blank_count FROM hcps UNION ALL SELECT 'hcps' AS table_name, 'decile' AS column_name, count(*) AS rows, count(*) FILTER (WHERE decile IS NULL) AS null_count, 0::BIGINT AS blank_count FROM hcps UNION ALL SELECT 'calls' AS table_name, 'call_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE call_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(call_id, '^\s*$')) AS blank_count FROM calls UNION ALL SELECT 'calls' AS table_name, 'rep_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rep_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(rep_id, '^\s*$')) AS blank_count FROM calls UNION ALL SELECT 'calls' AS table_name, 'hcp_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hcp_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(hcp_id, '^\s*$')) AS blank_count FROM calls UNION ALL SELECT 'calls' AS table_name, 'call_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE call_date IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(call_date, '^\s*$')) AS blank_count FROM calls UNION ALL SELECT 'calls' AS table_name, 'call_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE call_type IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(call_type, '^\s*$')) AS blank_count FROM calls UNION ALL SELECT 'calls' AS table_name, 'duration_min' AS column_name, count(*) AS rows, count(*) FILTER (WHERE duration_min IS NULL) AS null_count, 0::BIGINT AS blank_count FROM calls UNION ALL SELECT 'prescriptions' AS table_name, 'script_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE script_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(script_id, '^\s*$')) AS blank_count FROM prescriptions UNION ALL SELECT 'prescriptions' AS table_name, 'hcp_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hcp_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(hcp_id, '^\s*$')) AS blank_count FROM prescriptions UNION ALL SELECT 'prescriptions' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(product_id, '^\s*$')) AS blank_count FROM prescriptions UNION ALL SELECT 'prescriptions' AS table_name, 'month' AS column_name, count(*) AS rows, count(*) FILTER (WHERE month IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(month, '^\s*$')) AS blank_count FROM prescriptions UNION ALL SELECT 'prescriptions' AS table_name, 'script_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE script_count IS NULL) AS null_count, 0::BIGINT AS blank_count FROM prescriptions UNION ALL SELECT 'players' AS table_name, 'player_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE player_id IS NULL) AS null_count, 0::BIGINT AS blank_count FROM players UNION ALL SELECT 'players' AS table_name, 'install_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE install_date IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(install_date, '^\s*$')) AS blank_count FROM players UNION ALL SELECT 'players' AS table_name, 'platform' AS column_name, count(*) AS rows, count(*) FILTER (WHERE platform IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(platform, '^\s*$')) AS blank_count FROM players UNION ALL SELECT 'players' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(country, '^\s*$')) AS blank_count FROM players UNION ALL SELECT 'players' AS table_name, 'acquisition_channel' AS column_name, count(*) AS rows, count(*) FILTER (WHERE acquisition_channel IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(acquisition_channel, '^\s*$')) AS blank_count FROM players UNION ALL SELECT 'sessions' AS table_name, 'player_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE player_id IS NULL) AS null_count, 0::BIGINT AS blank_count FROM sessions UNION ALL SELECT 'sessions' AS table_name, 'day_since_install' AS column_name, count(*) AS rows, count(*) FILTER (WHERE day_since_install IS NULL) AS null_count, 0::BIGINT AS blank_count FROM sessions UNION ALL SELECT 'sessions' AS table_name, 'duration_min' AS column_name, count(*) AS rows, count(*) FILTER (WHERE duration_min IS NULL) AS null_count, 0::BIGINT AS blank_count FROM sessions UNION ALL SELECT 'sessions' AS table_name, 'session_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_time IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(session_time, '^\s*$')) AS blank_count FROM sessions UNION ALL SELECT 'matches' AS table_name, 'match_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE match_id IS NULL) AS null_count, 0::BIGINT AS blank_count FROM matches UNION ALL SELECT 'matches' AS table_name, 'player_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE player_id IS NULL) AS null_count, 0::BIGINT AS blank_count FROM matches UNION ALL SELECT 'matches' AS table_name, 'match_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE match_time IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(match_time, '^\s*$')) AS blank_count FROM matches UNION ALL SELECT 'matches' AS table_name, 'item_equipped' AS column_name, count(*) AS rows, count(*) FILTER (WHERE item_equipped IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(item_equipped, '^\s*$')) AS blank_count FROM matches UNION ALL SELECT 'matches' AS table_name, 'won' AS column_name, count(*) AS rows, count(*) FILTER (WHERE won IS NULL) AS null_count, 0::BIGINT AS blank_count FROM matches UNION ALL SELECT 'matches' AS table_name, 'match_duration_min' AS column_name, count(*) AS rows, count(*) FILTER (WHERE match_duration_min IS NULL) AS null_count, 0::BIGINT AS blank_count FROM matches UNION ALL SELECT 'coin_txns' AS table_name, 'txn_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE txn_id IS NULL) AS null_count, 0::BIGINT AS blank_count FROM coin_txns UNION ALL SELECT 'coin_txns' AS table_name, 'player_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE player_id IS NULL) AS null_count, 0::BIGINT AS blank_count FROM coin_txns UNION ALL SELECT 'coin_txns' AS table_name, 'txn_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE txn_time IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(txn_time, '^\s*$')) AS blank_count FROM coin_txns UNION ALL SELECT 'coin_txns' AS table_name, 'txn_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE txn_type IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(txn_type, '^\s*$')) AS blank_count FROM coin_txns UNION ALL SELECT 'coin_txns' AS table_name, 'flow' AS column_name, count(*) AS rows, count(*) FILTER (WHERE flow IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(flow, '^\s*$')) AS blank_count FROM coin_txns UNION ALL SELECT 'coin_txns' AS table_name, 'amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS null_count, 0::BIGINT AS blank_count FROM coin_txns UNION ALL SELECT 'purchases' AS table_name, 'purchase_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE purchase_id IS NULL) AS null_count, 0::BIGINT AS blank_count FROM purchases UNION ALL SELECT 'purchases' AS table_name, 'player_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE player_id IS NULL) AS null_count, 0::BIGINT AS blank_count FROM purchases UNION ALL SELECT 'purchases' AS table_name, 'purchase_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE purchase_time IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(purchase_time, '^\s*$')) AS blank_count FROM purchases UNION ALL SELECT 'purchases' AS table_name, 'item_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE item_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(item_name, '^\s*$')) AS blank_count FROM purchases UNION ALL SELECT 'purchases' AS table_name, 'payment_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_type IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(payment_type, '^\s*$')) AS blank_count FROM purchases UNION ALL SELECT 'purchases' AS table_name, 'usd_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usd_amount IS NULL) AS null_count, 0::BIGINT AS blank_count FROM purchases UNION ALL SELECT 'gear' AS table_name, 'item_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE item_name IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(item_name, '^\s*$')) AS blank_count FROM gear UNION ALL SELECT 'gear' AS table_name, 'slot' AS column_name, count(*) AS rows, count(*) FILTER (WHERE slot IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(slot, '^\s*$')) AS blank_count FROM gear UNION ALL SELECT 'gear' AS table_name, 'base_price_soft' AS column_name, count(*) AS rows, count(*) FILTER (WHERE base_price_soft IS NULL) AS null_count, 0::BIGINT AS blank_count FROM gear UNION ALL SELECT 'gear' AS table_name, 'design_power' AS column_name, count(*) AS rows, count(*) FILTER (WHERE design_power IS NULL) AS null_count, 0::BIGINT AS blank_count FROM gear UNION ALL SELECT 'gear' AS table_name, 'is_premium' AS column_name, count(*) AS rows, count(*) FILTER (WHERE is_premium IS NULL) AS null_count, 0::BIGINT AS blank_count FROM gear UNION ALL SELECT 'index_monthly' AS table_name, 'index_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE index_code IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(index_code, '^\s*$')) AS blank_count FROM index_monthly UNION ALL SELECT 'index_monthly' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(date, '^\s*$')) AS blank_count FROM index_monthly UNION ALL SELECT 'index_monthly' AS table_name, 'sp500' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sp500 IS NULL) AS null_count, 0::BIGINT AS blank_count FROM index_monthly UNION ALL SELECT 'index_monthly' AS table_name, 'dividend' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dividend IS NULL) AS null_count, 0::BIGINT AS blank_count FROM index_monthly UNION ALL SELECT 'index_monthly' AS table_name, 'earnings' AS column_name, count(*) AS rows, count(*) FILTER (WHERE earnings IS NULL) AS null_count, 0::BIGINT AS blank_count FROM index_monthly UNION ALL SELECT 'index_monthly' AS table_name, 'consumer_price_index' AS column_name, count(*) AS rows, count(*) FILTER (WHERE consumer_price_index IS NULL) AS null_count, 0::BIGINT AS blank_count FROM index_monthly UNION ALL SELECT 'index_monthly' AS table_name, 'long_interest_rate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE long_interest_rate IS NULL) AS null_count, 0::BIGINT AS blank_count FROM index_monthly UNION ALL SELECT 'index_monthly' AS table_name, 'real_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE real_price IS NULL) AS null_count, 0::BIGINT AS blank_count FROM index_monthly UNION ALL SELECT 'index_monthly' AS table_name, 'real_dividend' AS column_name, count(*) AS rows, count(*) FILTER (WHERE real_dividend IS NULL) AS null_count, 0::BIGINT AS blank_count FROM index_monthly UNION ALL SELECT 'index_monthly' AS table_name, 'real_earnings' AS column_name, count(*) AS rows, count(*) FILTER (WHERE real_earnings IS NULL) AS null_count, 0::BIGINT AS blank_count FROM index_monthly UNION ALL SELECT 'index_monthly' AS table_name, 'pe10' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pe10 IS NULL) AS null_count, 0::BIGINT AS blank_count FROM index_monthly UNION ALL SELECT 'vol_daily' AS table_name, 'index_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE index_code IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(index_code, '^\s*$')) AS blank_count FROM vol_daily UNION ALL SELECT 'vol_daily' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_count, count(*) FILTER (WHERE regexp_matches(date, '^\s*$')) AS blank_count FROM vol_daily UNION ALL SELECT 'vol_daily' AS table_name, 'open' AS column_name, count(*) AS rows, count(*) FILTER (WHERE open IS NULL) AS null_count, 0::BIGINT AS blank_count FROM vol_daily UNION ALL SELECT 'vol_daily' AS table_name, 'high' AS column_name, count(*) AS rows, count(*) FILTER (WHERE high IS NULL) AS null_count, 0::BIGINT AS blank_count FROM vol_daily UNION ALL SELECT 'vol_daily' AS table_name, 'low' AS column_name, count(*) AS rows, count(*) FILTER (WHERE low IS NULL) AS null_count, 0::BIGINT AS blank_count FROM vol_daily UNION ALL SELECT 'vol_daily' AS table_name, 'close' AS column_name, count(*) AS rows, count(*) FILTER (WHERE close IS NULL) AS null_count, 0::BIGINT AS blank_count FROM vol_daily
