WITH s AS (
SELECT player_id, day_since_install, CASE WHEN duration_min >= 0 THEN duration_min END AS duration_min,
       COALESCE(CASE WHEN regexp_matches(session_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(session_time, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_matches(session_time, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2} [AaPp][Mm]$') THEN try_strptime(session_time, '%m/%d/%Y %I:%M %p') END) AS session_time
  FROM (SELECT DISTINCT * FROM sessions)
),
seen AS (SELECT DISTINCT player_id, session_time::DATE AS day FROM s WHERE session_time IS NOT NULL),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM seen)
SELECT date,
       count(DISTINCT player_id) FILTER (day = date) AS dau,
       count(DISTINCT player_id) FILTER (day > date - 7) AS wau,
       count(DISTINCT player_id) AS mau,
       count(DISTINCT player_id) FILTER (day = date) / nullif(count(DISTINCT player_id), 0) AS stickiness
FROM calendar LEFT JOIN seen ON day <= date AND day > date - 28
GROUP BY date
