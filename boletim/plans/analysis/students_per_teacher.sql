-- Students per teacher over the schools that report both.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(sg_uf) AS sigla_uf,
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
), staffed AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        sum(try_cast(
            regexp_extract(qt_doc_bas, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4)
        )) AS teachers
    FROM docente
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
)
SELECT
    ano_censo,
    sigla_uf,
    dependencia_administrativa,
    count(*) AS schools,
    sum(enrolment)::DOUBLE AS enrolment,
    sum(teachers)::DOUBLE AS teachers,
    sign(sum(enrolment)) * sign(sum(teachers)) * (
        (abs(sum(enrolment)) * 2000000 + abs(sum(teachers)) * 10000)::HUGEINT
        // nullif(abs(sum(teachers)) * 20000, 0)::HUGEINT
    ) / 100 AS students_per_teacher
FROM school JOIN enrolled USING (ano_censo, id_escola) JOIN staffed USING (ano_censo, id_escola)
WHERE enrolment IS NOT NULL AND teachers IS NOT NULL
GROUP BY ano_censo, sigla_uf, dependencia_administrativa
