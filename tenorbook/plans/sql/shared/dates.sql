-- Each different date text of "source", with the first form that makes it a real date and the moment it means.
date_readings AS (
    SELECT date_text, trim(date_text, ' ') AS t, list_filter([
        {form: 'iso', moment: CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?'
                || '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END},
        {form: 'ymd_slash', moment: CASE WHEN regexp_full_match(t, '\d{4}/\d\d?/\d\d?')
            THEN try_strptime(t, '%Y/%m/%d') END},
        {form: 'mdy_slash', moment: CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(t, '%m/%d/%Y') END},
        {form: 'dmy_slash', moment: CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(t, '%d/%m/%Y') END},
        {form: 'compact', moment: CASE WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d') END},
        {form: 'day_month', moment: CASE WHEN regexp_full_match(t, '\d\d? [A-Za-z]{3} \d{4}')
            THEN try_strptime(t, '%d %b %Y') END},
        {form: 'month_day', moment: CASE
            WHEN regexp_full_match(t, '[A-Za-z]+ \d\d?, \d{4}') THEN try_strptime(t, ['%b %d, %Y', '%B %d, %Y']) END}
    ], lambda reading: year(reading.moment) >= 1)[1] AS reading
    FROM (SELECT start_date AS date_text FROM source UNION SELECT end_date FROM source)
),
dated AS (
    SELECT source.* REPLACE (s.reading.moment AS start_date, e.reading.moment AS end_date),
           source.start_date AS start_text, source.end_date AS end_text
    FROM source
    LEFT JOIN date_readings s ON s.date_text = source.start_date
    LEFT JOIN date_readings e ON e.date_text = source.end_date
)
