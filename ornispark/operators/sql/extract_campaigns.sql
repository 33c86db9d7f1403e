SELECT campaign AS campaign_code, min(year) AS start_year, max(year) AS end_year FROM survey_rows WHERE campaign IS NOT NULL GROUP BY campaign
