SELECT * FROM all_findings WHERE action = 'FLAGGED → VALIDATION_QUEUE'
