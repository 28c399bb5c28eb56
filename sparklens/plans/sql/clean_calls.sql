SELECT call_id, rep_id, hcp_id, call_date, date_trunc('month', call_date)::DATE AS call_month, k.call_type,
         COALESCE(duration_min, m.med) AS duration_min
  FROM (
    SELECT * FROM (
      SELECT call_id, rep_id, hcp_id, COALESCE(CASE WHEN regexp_matches(call_date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(call_date, '%Y-%m-%d') END, CASE WHEN regexp_matches(call_date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(call_date, '%m/%d/%Y') END, CASE WHEN regexp_matches(call_date, '^\d{2}-[A-Za-z]{3}-\d{4}$') THEN try_strptime(call_date, '%d-%b-%Y') END)::DATE AS call_date, regexp_replace(call_type, '^\s+|\s+$', '', 'g') AS call_type,
             CASE WHEN duration_min BETWEEN 0 AND 120 THEN duration_min END AS duration_min
      FROM (SELECT *, row_number() OVER (PARTITION BY call_id) AS rn FROM calls) WHERE rn = 1)
    WHERE call_date IS NULL OR call_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') k
  LEFT JOIN (
    SELECT call_type, median(duration_min) AS med FROM (
      SELECT regexp_replace(call_type, '^\s+|\s+$', '', 'g') AS call_type, COALESCE(CASE WHEN regexp_matches(call_date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(call_date, '%Y-%m-%d') END, CASE WHEN regexp_matches(call_date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(call_date, '%m/%d/%Y') END, CASE WHEN regexp_matches(call_date, '^\d{2}-[A-Za-z]{3}-\d{4}$') THEN try_strptime(call_date, '%d-%b-%Y') END)::DATE AS call_date,
             CASE WHEN duration_min BETWEEN 0 AND 120 THEN duration_min END AS duration_min
      FROM (SELECT *, row_number() OVER (PARTITION BY call_id) AS rn FROM calls) WHERE rn = 1)
    WHERE call_date IS NULL OR call_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY call_type) m
  ON k.call_type IS NOT DISTINCT FROM m.call_type
