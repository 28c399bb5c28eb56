SELECT rep_id, rep_name, region_id, tenure_years, (email IS NULL OR regexp_replace(email, '^\s+|\s+$', '', 'g') = '') AS email_missing FROM reps
