-- The export's lines with their kind and fields, and its records as raw agreements.
kinds AS (
    SELECT *, CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN line_text = 'agreement_id,customer_id,asset_type,start_date,end_date,monthly_payment,currency,status'
            THEN 'header'
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){1,8}') THEN 'record'
        ELSE 'malformed' END AS kind
    FROM agreement_export_lines
),
unquoted AS (
    SELECT *, CASE WHEN kind = 'record' THEN [
        CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS texts
    FROM kinds
),
lines AS (
    SELECT *,
           [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN f END
            FOR f IN texts] AS fields,
           CASE WHEN regexp_full_match(fields[6], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(fields[6] AS DECIMAL(12, 2)) END AS amount
    FROM unquoted
),
export_records AS (
    SELECT file_name, fields[1] AS agreement_id, fields[2] AS customer_id, fields[3] AS asset_type,
           fields[4] AS start_date, fields[5] AS end_date, amount AS monthly_payment,
           fields[7] AS currency, fields[8] AS status
    FROM lines WHERE kind = 'record'
)
