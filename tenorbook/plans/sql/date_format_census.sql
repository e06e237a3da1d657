WITH source AS (FROM raw_agreements),
${dates},
cells AS (
    SELECT 'start_date' AS column_name, start_date AS date_text FROM source
    UNION ALL SELECT 'end_date', end_date FROM source
)
SELECT column_name, if(date_text IS NULL, 'missing', coalesce(reading.form, 'unreadable')) AS date_form,
       count(*) AS value_count,
       count(*) FILTER (reading.form = 'mdy_slash' AND try_strptime(t, '%d/%m/%Y') <> reading.moment)
           AS ambiguous_count,
       min(reading.moment)::DATE AS earliest, max(reading.moment)::DATE AS latest
FROM cells LEFT JOIN date_readings USING (date_text)
GROUP BY 1, 2
