WITH source AS (FROM raw_agreements),
${dates}
SELECT * EXCLUDE (start_text, end_text) FROM dated
