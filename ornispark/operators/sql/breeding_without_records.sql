SELECT DISTINCT b.unit, b.sci_name FROM breeding_sheet b
WHERE b.is_breeding = 1
  AND NOT EXISTS (SELECT 1 FROM survey_rows r WHERE r.unit = b.unit AND r.sci_name = b.sci_name)
