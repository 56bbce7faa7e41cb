WITH counted AS (
  SELECT sheet, rows_in AS records_in,
         if(sheet = 'bag_production', (SELECT count(*) FROM cleaned_bags_keep_first), rows_clean)
           AS records_clean,
         (SELECT count(*) FROM found WHERE is_flagged AND sheet = y.sheet) AS queued,
         (SELECT count(*) FROM validation_queue WHERE sheet = y.sheet) AS queue_before
  FROM cleaning_yield AS y
)
SELECT *, queue_before + queued AS queue_after FROM counted
