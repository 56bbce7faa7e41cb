SELECT (SELECT count(*) FROM sheet_rows) AS rows_in,
       (SELECT count(*) FROM kept_rows) AS rows_clean,
       (SELECT count(*) FROM found) AS findings,
       (SELECT coalesce(sum(missing_count), 0)::BIGINT FROM missing_profile) AS missing_cells,
       y.feedstock_type AS best_yield_feedstock, y.mean_pct AS best_yield_pct,
       c.feedstock_type AS best_carbon_feedstock, c.mean_pct AS best_carbon_pct,
       t.record_id AS worst_record_id, t.findings AS worst_record_findings, pearson_r, strength
FROM batch_size_correlation
LEFT JOIN best_feedstocks AS y ON y.criterion = 'conversion'
LEFT JOIN best_feedstocks AS c ON c.criterion = 'carbon'
LEFT JOIN top_flagged_records AS t ON t.row_position = 1
