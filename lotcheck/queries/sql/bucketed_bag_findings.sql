SELECT * FROM all_findings
WHERE rule IN ('duplicate_bags', 'orphan_bags', 'weight_discrepancies', 'reused_bags')
