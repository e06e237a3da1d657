WITH ${balances}
SELECT id, name, balance FROM balances
