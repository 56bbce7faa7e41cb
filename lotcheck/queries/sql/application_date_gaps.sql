SELECT row_id, coalesce(activity_id, '') AS record_id, as_date(entry_time) AS entry_date,
       as_date(e.application_date) AS application_date,
       (as_date(e.application_date) - entry_date)::INTEGER AS gap_days
FROM biochar_application AS e
WHERE gap_days > (SELECT max_gap_days FROM settings)
