SELECT 'calls' AS table_name, 'duration_min' AS column_name, min(duration_min)::DOUBLE AS min_value, max(duration_min)::DOUBLE AS max_value, count(*) FILTER (WHERE duration_min < 0 OR duration_min > 120) AS out_of_range FROM calls UNION ALL SELECT 'hcps' AS table_name, 'potential_score' AS column_name, min(potential_score)::DOUBLE AS min_value, max(potential_score)::DOUBLE AS max_value, count(*) FILTER (WHERE potential_score < 0 OR potential_score > 100) AS out_of_range FROM hcps UNION ALL SELECT 'prescriptions' AS table_name, 'script_count' AS column_name, min(script_count)::DOUBLE AS min_value, max(script_count)::DOUBLE AS max_value, count(*) FILTER (WHERE script_count < 0 OR script_count > 150) AS out_of_range FROM prescriptions UNION ALL SELECT 'sessions' AS table_name, 'duration_min' AS column_name, min(duration_min)::DOUBLE AS min_value, max(duration_min)::DOUBLE AS max_value, count(*) FILTER (WHERE duration_min < 0) AS out_of_range FROM sessions UNION ALL SELECT 'matches' AS table_name, 'won' AS column_name, min(won)::DOUBLE AS min_value, max(won)::DOUBLE AS max_value, count(*) FILTER (WHERE won < 0 OR won > 1) AS out_of_range FROM matches UNION ALL SELECT 'purchases' AS table_name, 'usd_amount' AS column_name, min(usd_amount)::DOUBLE AS min_value, max(usd_amount)::DOUBLE AS max_value, count(*) FILTER (WHERE usd_amount < 0) AS out_of_range FROM purchases UNION ALL SELECT 'coin_txns' AS table_name, 'amount' AS column_name, min(amount)::DOUBLE AS min_value, max(amount)::DOUBLE AS max_value, count(*) FILTER (WHERE (flow = 'source' AND amount < 0) OR (flow = 'sink' AND amount > 0)) AS out_of_range FROM coin_txns
