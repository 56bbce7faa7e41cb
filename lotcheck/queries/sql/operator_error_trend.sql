WITH per_row AS (
  SELECT row_sheet AS sheet, row_id, count(*) AS raised, bool_or(is_flagged) AS flagged
  FROM found
  GROUP BY ALL
)
SELECT coalesce(username, '') AS username, date_trunc('month', landed_at)::DATE AS landing_month,
       count(*) AS rows_entered, coalesce(sum(raised), 0)::BIGINT AS findings,
       count(*) FILTER (flagged) AS rows_flagged, 100 * rows_flagged / rows_entered AS flagged_pct
FROM sheet_rows LEFT JOIN per_row USING (sheet, row_id)
GROUP BY 1, 2
