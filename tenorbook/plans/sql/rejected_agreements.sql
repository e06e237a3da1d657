WITH ${ledger_rules}
SELECT * FROM checked WHERE reason IS NOT NULL
