SELECT *, (monthly_payment <= 0) IS TRUE AS has_payment_error FROM raw_agreements
