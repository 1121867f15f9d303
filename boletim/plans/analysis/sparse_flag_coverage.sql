-- The answers to every flag, by year and location.
SELECT
    nu_ano_censo AS ano_censo,
    CASE tp_localizacao WHEN '1' THEN 'urbana' WHEN '2' THEN 'rural' END AS localizacao,
    flag_name,
    count(*) FILTER (given = '1') AS yes_rows,
    count(*) FILTER (given = '0') AS no_rows,
    count(*) FILTER (given IS NULL) AS blank_rows,
    count(*) - yes_rows - no_rows - blank_rows AS odd_rows,
    (20001 * yes_rows + no_rows) // nullif(2 * (yes_rows + no_rows), 0) / 100 AS percent_yes
FROM escola UNPIVOT INCLUDE NULLS (given FOR flag_name IN (COLUMNS('^in_')))
WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
GROUP BY 1, 2, 3
