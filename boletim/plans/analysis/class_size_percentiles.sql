-- Interpolated percentiles of class size, by year and dependency.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        CASE max(tp_dependencia)
            WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual'
            WHEN '3' THEN 'municipal' WHEN '4' THEN 'privada'
        END AS dependencia_administrativa
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
), enrolled AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        sum(try_cast(
            regexp_extract(qt_mat_bas, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4)
        )) AS enrolment
    FROM matricula
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
), taught AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        sum(try_cast(
            regexp_extract(qt_tur_bas, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4)
        )) AS classes
    FROM turma
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
)
SELECT
    ano_censo,
    dependencia_administrativa,
    count(*) AS schools,
    quantile_cont(enrolment::DOUBLE / classes::DOUBLE, 0.1) AS p10,
    quantile_cont(enrolment::DOUBLE / classes::DOUBLE, 0.5) AS p50,
    quantile_cont(enrolment::DOUBLE / classes::DOUBLE, 0.9) AS p90
FROM school JOIN enrolled USING (ano_censo, id_escola) JOIN taught USING (ano_censo, id_escola)
WHERE enrolment > 0 AND classes > 0
GROUP BY ALL
