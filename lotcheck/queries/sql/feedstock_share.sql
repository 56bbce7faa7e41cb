SELECT feedstock_type, total_biochar_kg AS biochar_kg,
       100 * total_biochar_kg::DOUBLE / nullif(sum(total_biochar_kg) OVER (), 0) AS share_pct
FROM feedstock_efficiency
