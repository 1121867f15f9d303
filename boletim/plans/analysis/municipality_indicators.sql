-- Schools, internet access, enrolments and classes by year and municipality.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(co_municipio) AS id_municipio,
        bool_or(in_internet = '1') AS is_online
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
    id_municipio,
    count(*) AS schools,
    count(*) FILTER (is_online) AS schools_with_internet,
    sum(enrolment)::DOUBLE AS enrolment,
    sum(classes)::DOUBLE AS classes,
    sign(sum(enrolment)) * sign(sum(classes)) * (
        (abs(sum(enrolment)) * 2000000 + abs(sum(classes)) * 10000)::HUGEINT
        // nullif(abs(sum(classes)) * 20000, 0)::HUGEINT
    ) / 100 AS students_per_class
FROM school
LEFT JOIN enrolled USING (ano_censo, id_escola)
LEFT JOIN taught USING (ano_censo, id_escola)
GROUP BY ano_censo, id_municipio
