WITH last_bags AS (
  SELECT * FROM bag_production WHERE bag_id <> ''
  QUALIFY row_id = max(row_id) OVER (PARTITION BY bag_id)
), last_batches AS (
  SELECT * FROM biochar_production WHERE activity_id <> ''
  QUALIFY row_id = max(row_id) OVER (PARTITION BY activity_id)
), last_events AS (
  SELECT * FROM biochar_application WHERE activity_id <> ''
  QUALIFY row_id = max(row_id) OVER (PARTITION BY activity_id)
)
SELECT s.row_id, s.bag_id, s.application_id, g.row_id AS bag_row_id, b.row_id AS batch_row_id,
       b.activity_id AS batch_id, b.feedstock_type,
       as_number(b.carbon_content_pct) AS carbon_content_pct, e.row_id AS event_row_id,
       e.application_type, as_date(e.application_date) AS application_date,
       CASE WHEN g.row_id IS NULL THEN 'no_bag' WHEN b.row_id IS NULL THEN 'no_batch'
            WHEN e.row_id IS NULL THEN 'no_event'
            WHEN s.production_id NOT IN ('', b.activity_id) THEN 'batch_conflict'
            ELSE 'complete' END AS trace_status
FROM bag_application AS s
LEFT JOIN last_bags AS g ON g.bag_id = s.bag_id
LEFT JOIN last_batches AS b ON b.activity_id = g.production_id
LEFT JOIN last_events AS e ON e.activity_id = s.application_id
