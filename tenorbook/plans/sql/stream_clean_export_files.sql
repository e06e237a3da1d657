WITH ${export_records},
source AS (FROM export_records),
${cleaned}
SELECT * FROM cleaned
