WITH m AS (SELECT index_code, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(date, '%Y-%m-%d') END::DATE AS month, sp500,
  CASE WHEN dividend <> 0.0 THEN dividend END AS dividend, CASE WHEN earnings <> 0.0 THEN earnings END AS earnings, CASE WHEN consumer_price_index <> 0.0 THEN consumer_price_index END AS consumer_price_index, CASE WHEN long_interest_rate <> 0.0 THEN long_interest_rate END AS long_interest_rate, CASE WHEN real_price <> 0.0 THEN real_price END AS real_price, CASE WHEN real_dividend <> 0.0 THEN real_dividend END AS real_dividend, CASE WHEN real_earnings <> 0.0 THEN real_earnings END AS real_earnings, CASE WHEN pe10 <> 0.0 THEN pe10 END AS pe10
  FROM index_monthly),
       l AS (SELECT index_code, month, unnest([{'column_name': 'sp500', 'value': sp500::DOUBLE}, {'column_name': 'dividend', 'value': dividend::DOUBLE}, {'column_name': 'earnings', 'value': earnings::DOUBLE}, {'column_name': 'consumer_price_index', 'value': consumer_price_index::DOUBLE}, {'column_name': 'long_interest_rate', 'value': long_interest_rate::DOUBLE}, {'column_name': 'real_price', 'value': real_price::DOUBLE}, {'column_name': 'real_dividend', 'value': real_dividend::DOUBLE}, {'column_name': 'real_earnings', 'value': real_earnings::DOUBLE}, {'column_name': 'pe10', 'value': pe10::DOUBLE}]) AS s FROM m)
  SELECT index_code, s.column_name AS column_name, max(month) FILTER (WHERE s.value IS NOT NULL AND month IS NOT NULL) AS latest_month,
         arg_max(s.value, month) FILTER (WHERE s.value IS NOT NULL AND month IS NOT NULL) AS latest_value,
         count(*) FILTER (WHERE s.value IS NOT NULL AND month IS NOT NULL) AS valid_months
  FROM l GROUP BY 1, 2
