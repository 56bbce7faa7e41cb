SELECT (row_number() OVER (ORDER BY count(*) DESC, record_id))::INTEGER AS row_position,
       record_id, count(*) AS findings
FROM found
GROUP BY record_id
QUALIFY row_position <= 10
