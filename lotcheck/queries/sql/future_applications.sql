SELECT row_id, coalesce(activity_id, '') AS record_id, e.application_date AS original_value,
       as_date(e.application_date) AS application_date,
       (as_date(e.application_date) - (SELECT run_date FROM settings))::INTEGER AS days_ahead
FROM biochar_application AS e
WHERE days_ahead > 0
