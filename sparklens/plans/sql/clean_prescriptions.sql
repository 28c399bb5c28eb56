SELECT script_id, hcp_id, product_id, CASE WHEN regexp_matches(month, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(month, '%Y-%m-%d') END::DATE AS month, script_count
  FROM (SELECT *, row_number() OVER (PARTITION BY script_id) AS rn FROM prescriptions)
  WHERE rn = 1 AND (script_count IS NULL OR script_count BETWEEN 0 AND 150)
