WITH ${ledger_rules}
SELECT * EXCLUDE (reason) FROM checked WHERE reason IS NULL
