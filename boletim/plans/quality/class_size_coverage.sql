-- Students per class over all schools, and over those that report both figures.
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
), totals AS (
    SELECT
        ano_censo,
        sigla_uf,
        count(*) AS schools,
        count(enrolment) FILTER (classes IS NULL) AS only_enrolment,
        count(classes) FILTER (enrolment IS NULL) AS only_classes,
        sum(enrolment) AS all_students,
        sum(classes) AS all_classes,
        sum(enrolment) FILTER (classes IS NOT NULL) AS matched_students,
        sum(classes) FILTER (enrolment IS NOT NULL) AS matched_classes
    FROM school
    LEFT JOIN enrolled USING (ano_censo, id_escola)
    LEFT JOIN taught USING (ano_censo, id_escola)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (all_students, all_classes, matched_students, matched_classes),
    sign(all_students) * sign(all_classes) * (
        (abs(all_students) * 2000000 + abs(all_classes) * 10000)::HUGEINT
        // nullif(abs(all_classes) * 20000, 0)::HUGEINT
    ) / 100 AS overall_ratio,
    sign(matched_students) * sign(matched_classes) * (
        (abs(matched_students) * 2000000 + abs(matched_classes) * 10000)::HUGEINT
        // nullif(abs(matched_classes) * 20000, 0)::HUGEINT
    ) / 100 AS matched_ratio
FROM totals
