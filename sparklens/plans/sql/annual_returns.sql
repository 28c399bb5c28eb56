WITH y AS (SELECT index_code, year(month)::INTEGER AS year, arg_max(sp500, month) FILTER (WHERE sp500 IS NOT NULL) AS dec_close
             FROM (SELECT index_code, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(date, '%Y-%m-%d') END::DATE AS month, sp500,
  CASE WHEN dividend <> 0.0 THEN dividend END AS dividend, CASE WHEN earnings <> 0.0 THEN earnings END AS earnings, CASE WHEN consumer_price_index <> 0.0 THEN consumer_price_index END AS consumer_price_index, CASE WHEN long_interest_rate <> 0.0 THEN long_interest_rate END AS long_interest_rate, CASE WHEN real_price <> 0.0 THEN real_price END AS real_price, CASE WHEN real_dividend <> 0.0 THEN real_dividend END AS real_dividend, CASE WHEN real_earnings <> 0.0 THEN real_earnings END AS real_earnings, CASE WHEN pe10 <> 0.0 THEN pe10 END AS pe10
  FROM index_monthly) WHERE month IS NOT NULL GROUP BY 1, 2),
       l AS (SELECT *, lag(dec_close) OVER (PARTITION BY index_code ORDER BY year) AS prev_close FROM y)
  SELECT index_code, year, dec_close, prev_close, round((dec_close / prev_close - 1) * 100, 1) AS pct_return
  FROM l WHERE year >= 1928 AND prev_close IS NOT NULL
