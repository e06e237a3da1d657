WITH ${balances},
rounded AS (
    SELECT id, name, try_cast(number_text AS DECIMAL(36, 18)) AS exact,
           coalesce(try_cast(if(abs(exact) % 0.02 = 0.005, trunc(exact, 2), round(exact, 2)) AS DECIMAL(18, 2)), 0)
               AS amount
    FROM balances
),
sums AS (SELECT count(*) AS n, coalesce(sum(amount), 0) AS total FROM rounded),
${means}
SELECT unnest(range(1, 6)) AS position, unnest([
    '<h1>Report</h1>', '<dt>total_rows</dt><dd>' || n || '</dd>',
    '<dt>balance_mean</dt><dd>' || coalesce(mean::VARCHAR, 'None') || '</dd>',
    '<dt>balance_sum</dt><dd>' || total || '</dd>', '<tr><th>id</th><th>name</th><th>balance</th></tr>']) AS html
FROM means
UNION ALL
SELECT 5 + row_number() OVER (ORDER BY id NULLS FIRST, name NULLS FIRST, amount),
       '<tr><td>' || array_to_string([
           (coalesce(cell, 'None')).replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
               .replace('"', '&#34;').replace('''', '&#39;')
           FOR cell IN [id, name, amount::VARCHAR]], '</td><td>') || '</td></tr>'
FROM rounded
