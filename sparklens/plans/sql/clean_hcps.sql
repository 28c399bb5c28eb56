SELECT hcp_id, hcp_name, specialty, region_id, potential_score,
         COALESCE(potential_score, (SELECT median(p) FROM (SELECT CASE WHEN potential_score <= 100 THEN potential_score END AS p FROM hcps))) AS potential_filled,
         decile
  FROM (SELECT hcp_id, hcp_name, specialty, region_id, CASE WHEN potential_score <= 100 THEN potential_score END AS potential_score, decile FROM hcps)
