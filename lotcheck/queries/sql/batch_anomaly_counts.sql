WITH first_rows AS (
  SELECT activity_id, feedstock_type, as_count(number_of_bags) AS bags
  FROM biochar_production
  WHERE activity_id <> ''
  QUALIFY row_id = min(row_id) OVER (PARTITION BY activity_id)
), counted AS (
  SELECT *,
         (SELECT count(*) FROM found WHERE sheet = 'biochar_production' AND record_id = activity_id)
           AS direct_findings,
         (SELECT count(*) FROM found WHERE type_number = 9 AND record_id = activity_id)
           AS mismatch_findings,
         (SELECT count(*) FROM found JOIN sheet_rows USING (sheet, row_id)
          WHERE type_number <> 9 AND production_id = activity_id) AS bag_findings
  FROM first_rows
)
SELECT *, direct_findings + mismatch_findings + bag_findings AS total_findings FROM counted
