SELECT count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop(n_calls) > 0 AND var_pop(total_scripts) > 0 THEN corr(total_scripts, n_calls) END AS r FROM (
  SELECT h.hcp_id, h.region_id, h.potential_filled, h.decile,
         COALESCE(c.n, 0)::BIGINT AS n_calls, COALESCE(s.t, 0)::BIGINT AS total_scripts
  FROM (
  SELECT hcp_id, hcp_name, specialty, region_id, potential_score,
         COALESCE(potential_score, (SELECT median(p) FROM (SELECT CASE WHEN potential_score <= 100 THEN potential_score END AS p FROM hcps))) AS potential_filled,
         decile
  FROM (SELECT hcp_id, hcp_name, specialty, region_id, CASE WHEN potential_score <= 100 THEN potential_score END AS potential_score, decile FROM hcps)) h
  LEFT JOIN (SELECT hcp_id, count(*) AS n FROM (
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
  ON k.call_type IS NOT DISTINCT FROM m.call_type) GROUP BY hcp_id) c ON h.hcp_id = c.hcp_id
  LEFT JOIN (SELECT hcp_id, sum(script_count) AS t FROM (
  SELECT script_id, hcp_id, product_id, CASE WHEN regexp_matches(month, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(month, '%Y-%m-%d') END::DATE AS month, script_count
  FROM (SELECT *, row_number() OVER (PARTITION BY script_id) AS rn FROM prescriptions)
  WHERE rn = 1 AND (script_count IS NULL OR script_count BETWEEN 0 AND 150)) GROUP BY hcp_id) s ON h.hcp_id = s.hcp_id)
