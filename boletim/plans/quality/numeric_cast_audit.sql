-- Nulls, numbers and malformed texts in each quantity column, by year.
WITH cells AS (
    SELECT 'escola' AS table_name, column_name, nu_ano_censo, written
    FROM escola UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS('^qt_')))
    UNION ALL
    SELECT 'turma' AS table_name, column_name, nu_ano_censo, written
    FROM turma UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS('^qt_')))
    UNION ALL
    SELECT 'matricula' AS table_name, column_name, nu_ano_censo, written
    FROM matricula UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS('^qt_')))
    UNION ALL
    SELECT 'docente' AS table_name, column_name, nu_ano_censo, written
    FROM docente UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS('^qt_')))
), parsed AS (
    SELECT
        *,
        try_cast(regexp_extract(written, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4)) AS n
    FROM cells
)
SELECT
    table_name,
    column_name,
    nu_ano_censo,
    count(*) - count(written) AS null_count,
    count(n) AS number_count,
    count(written) - count(n) AS malformed_count,
    sum(n)::DOUBLE AS total,
    min(n)::DOUBLE AS smallest,
    max(n)::DOUBLE AS largest,
    min(written) FILTER (n IS NULL) AS first_malformed
FROM parsed
GROUP BY ALL
