-- Enrolments, classes and teachers of every school-year that any table knows.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(sg_uf) AS sigla_uf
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
    id_escola,
    school.id_escola IS NOT NULL AS has_school_row,
    sigla_uf,
    enrolment::DOUBLE AS enrolment,
    classes::DOUBLE AS classes,
    teachers::DOUBLE AS teachers,
    sign(enrolment) * sign(classes) * (
        (abs(enrolment) * 2000000 + abs(classes) * 10000)::HUGEINT
        // nullif(abs(classes) * 20000, 0)::HUGEINT
    ) / 100 AS students_per_class
FROM school
FULL JOIN enrolled USING (ano_censo, id_escola)
FULL JOIN taught USING (ano_censo, id_escola)
FULL JOIN staffed USING (ano_censo, id_escola)
