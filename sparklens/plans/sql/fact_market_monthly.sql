SELECT index_code, month, round_even((sp500)::DOUBLE, 2) AS sp500_nominal, round_even((real_price)::DOUBLE, 2) AS sp500_real, round_even((cape)::DOUBLE, 2) AS cape,
         round_even((vix)::DOUBLE, 2) AS vix, round_even((rate_10y)::DOUBLE, 2) AS rate_10y, round_even((sp_ret)::DOUBLE, 4) AS sp_return_m, round_even((real_ret)::DOUBLE, 4) AS real_return_m,
         round_even((vol_12m)::DOUBLE, 4) AS volatility_12m, round_even((drawdown)::DOUBLE, 4) AS drawdown, year(month)::INTEGER AS year,
         (floor(year(month) / 10) * 10)::BIGINT::VARCHAR || 's' AS decade
  FROM (
  WITH a AS (SELECT m.index_code, m.month, m.sp500, m.real_price, m.pe10 AS cape, v.vix, m.long_interest_rate AS rate_10y
             FROM (SELECT index_code, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(date, '%Y-%m-%d') END::DATE AS month, sp500,
  CASE WHEN dividend <> 0.0 THEN dividend END AS dividend, CASE WHEN earnings <> 0.0 THEN earnings END AS earnings, CASE WHEN consumer_price_index <> 0.0 THEN consumer_price_index END AS consumer_price_index, CASE WHEN long_interest_rate <> 0.0 THEN long_interest_rate END AS long_interest_rate, CASE WHEN real_price <> 0.0 THEN real_price END AS real_price, CASE WHEN real_dividend <> 0.0 THEN real_dividend END AS real_dividend, CASE WHEN real_earnings <> 0.0 THEN real_earnings END AS real_earnings, CASE WHEN pe10 <> 0.0 THEN pe10 END AS pe10
  FROM index_monthly) m LEFT JOIN (
  WITH d AS (SELECT index_code, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(date, '%Y-%m-%d') END::DATE AS day, close FROM vol_daily),
       m AS (SELECT index_code, date_trunc('month', day)::DATE AS month, avg(close) AS vix FROM d WHERE day IS NOT NULL GROUP BY 1, 2),
       sp AS (SELECT index_code, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m GROUP BY 1)
  SELECT sp.index_code, sp.month, m.vix FROM sp LEFT JOIN m USING (index_code, month)) v USING (index_code, month) WHERE m.month IS NOT NULL),
       b AS (SELECT *, CASE WHEN lag(sp500) OVER w <> 0 THEN sp500 / lag(sp500) OVER w - 1 END AS sp_ret,
                       CASE WHEN lag(real_price) OVER w <> 0 THEN real_price / lag(real_price) OVER w - 1 END AS real_ret
             FROM a WINDOW w AS (PARTITION BY index_code ORDER BY month))
  SELECT index_code, month, sp500, real_price, cape, vix, rate_10y, sp_ret, real_ret,
         CASE WHEN count(sp_ret) OVER w12 = 12 THEN stddev_samp(sp_ret) OVER w12 * sqrt(12) END AS vol_12m,
         CASE WHEN real_price IS NOT NULL THEN real_price / max(real_price) OVER wr - 1 END AS drawdown
  FROM b WINDOW w12 AS (PARTITION BY index_code ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
                wr AS (PARTITION BY index_code ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
