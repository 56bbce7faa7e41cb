WITH decided AS (
  SELECT split_part(coalesce(sheet, ''), ' ', 1) AS source_sheet,
         coalesce(reviewed_by, '') AS reviewed_by,
         as_time(detected_at) AS detected, as_time(resolved_at) AS resolved,
         if(resolved::DATE >= detected::DATE, greatest(date_diff('second', detected, resolved), 0),
            NULL) AS wait
  FROM queue_merge_decisions
  WHERE action = 'FLAGGED → VALIDATION_QUEUE'
    AND lower(stripped(resolution)) IN ('approved', 'rejected', 'corrected')
)
SELECT source_sheet, reviewed_by, count(*) AS entries,
       count(*) FILTER (detected IS NULL OR resolved IS NULL) AS untimed,
       count(*) FILTER (resolved::DATE < detected::DATE) AS backdated,
       quantile_cont(wait, 0.5) AS median_seconds, quantile_cont(wait, 0.9) AS p90_seconds,
       max(wait) AS max_seconds
FROM decided
GROUP BY ALL
