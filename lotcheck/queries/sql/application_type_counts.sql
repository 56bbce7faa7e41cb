SELECT application_type, count(*) AS events,
       row_number() OVER (ORDER BY count(*) DESC, application_type) AS row_position
FROM biochar_application
WHERE application_type IS NOT NULL
GROUP BY application_type
