SELECT index_code, first_real, last_real, span_days,
         CASE WHEN span_days <> 0 AND first_real > 0 AND last_real IS NOT NULL THEN pow(last_real / first_real, 365.25 / span_days) - 1 END AS cagr
  FROM (SELECT index_code, arg_min(real_price, month) FILTER (WHERE real_price IS NOT NULL) AS first_real,
               arg_max(real_price, month) FILTER (WHERE real_price IS NOT NULL) AS last_real,
               date_diff('day', min(month), max(month))::BIGINT AS span_days
        FROM (SELECT index_code, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(date, '%Y-%m-%d') END::DATE AS month, sp500,
  CASE WHEN dividend <> 0.0 THEN dividend END AS dividend, CASE WHEN earnings <> 0.0 THEN earnings END AS earnings, CASE WHEN consumer_price_index <> 0.0 THEN consumer_price_index END AS consumer_price_index, CASE WHEN long_interest_rate <> 0.0 THEN long_interest_rate END AS long_interest_rate, CASE WHEN real_price <> 0.0 THEN real_price END AS real_price, CASE WHEN real_dividend <> 0.0 THEN real_dividend END AS real_dividend, CASE WHEN real_earnings <> 0.0 THEN real_earnings END AS real_earnings, CASE WHEN pe10 <> 0.0 THEN pe10 END AS pe10
  FROM index_monthly) WHERE month IS NOT NULL GROUP BY 1)
