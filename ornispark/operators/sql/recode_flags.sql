SELECT record_id,
       CASE protocol WHEN 'A' THEN true WHEN 'B' THEN false END AS first_five_mins,
       CASE WHEN interaction IS NULL THEN false WHEN interaction = 'yes' THEN true WHEN interaction = 'no' THEN false END AS is_interacting,
       CASE WHEN pilot IS NULL THEN false WHEN pilot = 'True' THEN true WHEN pilot = 'False' THEN false END AS is_pilot
FROM survey_rows
