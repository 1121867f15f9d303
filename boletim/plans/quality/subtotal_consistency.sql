-- School-years with a row whose split differs from its total.
WITH reported AS (
    SELECT 'turma' AS table_name, nu_ano_censo, co_entidade,
        [qt_tur_bas, qt_tur_iniciais, qt_tur_finais, qt_tur_medio] AS written
    FROM turma
    UNION ALL
    SELECT 'matricula', nu_ano_censo, co_entidade, [qt_mat_bas, qt_mat_fem, qt_mat_masc]
    FROM matricula
), parsed AS (
    SELECT *, [
        try_cast(regexp_extract(cell, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4))
        FOR cell IN written
    ] AS n
    FROM reported
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
)
SELECT
    table_name,
    nu_ano_censo AS ano_censo,
    co_entidade AS id_escola,
    count(*) AS checked_rows,
    count(*) FILTER (n[1] <> list_sum(n[2:])) AS mismatched_rows,
    sum(abs(n[1] - list_sum(n[2:])))::DOUBLE AS absolute_gap
FROM parsed
WHERE list_count(n) = len(n)
GROUP BY ALL
HAVING mismatched_rows > 0
