SELECT DISTINCT record_id FROM survey_rows
WHERE (campaign = 'T0' AND pilot IS DISTINCT FROM 'True') OR (campaign IS NOT NULL AND campaign <> 'T0' AND pilot IS DISTINCT FROM 'False')
