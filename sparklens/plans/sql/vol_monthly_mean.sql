WITH d AS (SELECT index_code, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(date, '%Y-%m-%d') END::DATE AS day, close FROM vol_daily),
       m AS (SELECT index_code, date_trunc('month', day)::DATE AS month, avg(close) AS vix FROM d WHERE day IS NOT NULL GROUP BY 1, 2),
       sp AS (SELECT index_code, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m GROUP BY 1)
  SELECT sp.index_code, sp.month, m.vix FROM sp LEFT JOIN m USING (index_code, month)
