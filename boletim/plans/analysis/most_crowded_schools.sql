-- The ten schools with the most students per class in each year and state.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(sg_uf) AS sigla_uf,
        max(no_entidade) AS nome_escola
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
    sigla_uf,
    (row_number() OVER (
        PARTITION BY ano_censo, sigla_uf
        ORDER BY enrolment::DOUBLE / classes::DOUBLE DESC, id_escola
    ))::INTEGER AS ranking,
    id_escola,
    nome_escola,
    enrolment::DOUBLE AS enrolment,
    classes::DOUBLE AS classes,
    enrolment::DOUBLE / classes::DOUBLE AS students_per_class
FROM school JOIN enrolled USING (ano_censo, id_escola) JOIN taught USING (ano_censo, id_escola)
WHERE enrolment > 0 AND classes > 0
QUALIFY ranking <= 10
