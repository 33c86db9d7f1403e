SELECT DISTINCT record_id, reason FROM (
  SELECT record_id, CASE WHEN date IS NOT NULL AND coalesce(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE), CAST(try_strptime(substr(date, 1, 10), '%d/%m/%Y') AS DATE)) IS NULL THEN 'unparsed_date'
                         WHEN year(coalesce(CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE), CAST(try_strptime(substr(date, 1, 10), '%d/%m/%Y') AS DATE))) <> year THEN 'date_year_mismatch' END AS reason
  FROM survey_rows) WHERE reason IS NOT NULL
