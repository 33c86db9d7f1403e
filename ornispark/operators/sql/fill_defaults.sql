SELECT record_id, coalesce(rad_0_20, 0) AS radius_0_20, coalesce(rad_20_100, 0) AS radius_20_100,
       coalesce(rad_100_250, 0) AS radius_100_250, coalesce(rad_over_250, 0) AS radius_over_250
FROM survey_rows
