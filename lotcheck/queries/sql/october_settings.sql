SELECT DATE '2025-10-31' AS run_date, 14 AS max_gap_days, 0.10 AS weight_tolerance,
       1 AS batch_tolerance_kg,
       ['Application-Pure Biochar', 'Application-Charged Biochar', 'Sale-Pure Biochar',
        'Sale-Charged Biochar', 'Application-Compost Blend'] AS application_types
