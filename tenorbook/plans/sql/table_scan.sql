SELECT agreement_id, customer_id, monthly_payment, status FROM raw_agreements
