SELECT DATE '2025-12-31' AS run_date, 30 AS max_gap_days, 0.05 AS weight_tolerance,
       0.01 AS batch_tolerance_kg,
       ['Application-Pure Biochar', 'Application-Charged Biochar', 'Sale-Pure Biochar',
        'Sale-Charged Biochar'] AS application_types
