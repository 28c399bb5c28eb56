WITH c AS (SELECT hcp_id, count(*) AS n FROM (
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
  ON k.call_type IS NOT DISTINCT FROM m.call_type) GROUP BY 1),
       s AS (SELECT hcp_id, sum(script_count) AS t FROM (
  SELECT s.script_id, s.month AS script_month, s.hcp_id, p.rep_id, s.product_id, h.region_id, s.script_count
  FROM (
  SELECT script_id, hcp_id, product_id, CASE WHEN regexp_matches(month, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(month, '%Y-%m-%d') END::DATE AS month, script_count
  FROM (SELECT *, row_number() OVER (PARTITION BY script_id) AS rn FROM prescriptions)
  WHERE rn = 1 AND (script_count IS NULL OR script_count BETWEEN 0 AND 150)) s LEFT JOIN (
  SELECT hcp_id, rep_id, n AS calls_by_rep FROM (
    SELECT hcp_id, rep_id, n, row_number() OVER (PARTITION BY hcp_id ORDER BY n DESC, rep_id) AS r
    FROM (SELECT hcp_id, rep_id, count(*) AS n FROM (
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
  ON k.call_type IS NOT DISTINCT FROM m.call_type) WHERE hcp_id IS NOT NULL AND rep_id IS NOT NULL GROUP BY hcp_id, rep_id))
  WHERE r = 1) p ON s.hcp_id = p.hcp_id LEFT JOIN hcps h ON s.hcp_id = h.hcp_id) GROUP BY 1),
       r AS (SELECT h.region_id, COALESCE(sum(s.t), 0)::BIGINT AS total_scripts, COALESCE(sum(c.n), 0)::BIGINT AS total_calls, count(*) AS hcp_count
             FROM hcps h LEFT JOIN c ON h.hcp_id = c.hcp_id LEFT JOIN s ON h.hcp_id = s.hcp_id GROUP BY 1),
       a AS (SELECT 'ALL' AS region_id, (SELECT COALESCE(sum(script_count), 0) FROM (
  SELECT s.script_id, s.month AS script_month, s.hcp_id, p.rep_id, s.product_id, h.region_id, s.script_count
  FROM (
  SELECT script_id, hcp_id, product_id, CASE WHEN regexp_matches(month, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(month, '%Y-%m-%d') END::DATE AS month, script_count
  FROM (SELECT *, row_number() OVER (PARTITION BY script_id) AS rn FROM prescriptions)
  WHERE rn = 1 AND (script_count IS NULL OR script_count BETWEEN 0 AND 150)) s LEFT JOIN (
  SELECT hcp_id, rep_id, n AS calls_by_rep FROM (
    SELECT hcp_id, rep_id, n, row_number() OVER (PARTITION BY hcp_id ORDER BY n DESC, rep_id) AS r
    FROM (SELECT hcp_id, rep_id, count(*) AS n FROM (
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
  ON k.call_type IS NOT DISTINCT FROM m.call_type) WHERE hcp_id IS NOT NULL AND rep_id IS NOT NULL GROUP BY hcp_id, rep_id))
  WHERE r = 1) p ON s.hcp_id = p.hcp_id LEFT JOIN hcps h ON s.hcp_id = h.hcp_id))::BIGINT AS total_scripts,
                    (SELECT count(*) FROM (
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
  ON k.call_type IS NOT DISTINCT FROM m.call_type))::BIGINT AS total_calls, (SELECT count(*) FROM hcps) AS hcp_count)
  SELECT *, CASE WHEN total_calls <> 0 THEN total_scripts::DOUBLE / total_calls END AS scripts_per_call FROM (SELECT * FROM r UNION ALL SELECT * FROM a)
