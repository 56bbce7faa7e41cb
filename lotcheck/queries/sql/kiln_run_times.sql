WITH cells AS (
  SELECT row_id, batch_date, side, cell,
         regexp_extract(stripped(cell), '^([01]?\d|2[0-3])(:[0-5]\d(:[0-5]\d)?|\.[0-5]\d)$') AS clock
  FROM batch_figures
  UNPIVOT INCLUDE NULLS (cell FOR side IN (actual_start_time, actual_finish_time))
), times AS (
  SELECT row_id, side, as_time(cell) AS dated,
         batch_date + try_strptime(clock, ['%H:%M:%S', '%H:%M', '%H.%M'])::TIME AS undated
  FROM cells
)
SELECT b.row_id, activity_id, coalesce(s.dated, s.undated) AS started_at,
       coalesce(f.dated, if(f.undated < started_at, f.undated + INTERVAL 1 DAY, f.undated))
         AS finished_at,
       date_diff('second', started_at, finished_at) AS run_seconds,
       date_diff('second', finished_at, entry_time) AS entry_delay_seconds,
       if(run_seconds > 0, 3600 * biochar_amount_kg::DOUBLE / run_seconds, NULL) AS kg_per_hour
FROM batch_figures AS b
JOIN times AS s ON s.row_id = b.row_id AND s.side = 'actual_start_time'
JOIN times AS f ON f.row_id = b.row_id AND f.side = 'actual_finish_time'
