SELECT 'calls' AS table_name, 'call_type' AS column_name, call_type AS value, count(*) AS rows FROM calls GROUP BY call_type UNION ALL SELECT 'hcps' AS table_name, 'specialty' AS column_name, specialty AS value, count(*) AS rows FROM hcps GROUP BY specialty UNION ALL SELECT 'players' AS table_name, 'platform' AS column_name, platform AS value, count(*) AS rows FROM players GROUP BY platform UNION ALL SELECT 'players' AS table_name, 'country' AS column_name, country AS value, count(*) AS rows FROM players GROUP BY country UNION ALL SELECT 'players' AS table_name, 'acquisition_channel' AS column_name, acquisition_channel AS value, count(*) AS rows FROM players GROUP BY acquisition_channel UNION ALL SELECT 'matches' AS table_name, 'item_equipped' AS column_name, item_equipped AS value, count(*) AS rows FROM matches GROUP BY item_equipped UNION ALL SELECT 'purchases' AS table_name, 'item_name' AS column_name, item_name AS value, count(*) AS rows FROM purchases GROUP BY item_name UNION ALL SELECT 'purchases' AS table_name, 'payment_type' AS column_name, payment_type AS value, count(*) AS rows FROM purchases GROUP BY payment_type UNION ALL SELECT 'coin_txns' AS table_name, 'txn_type' AS column_name, txn_type AS value, count(*) AS rows FROM coin_txns GROUP BY txn_type UNION ALL SELECT 'coin_txns' AS table_name, 'flow' AS column_name, flow AS value, count(*) AS rows FROM coin_txns GROUP BY flow
