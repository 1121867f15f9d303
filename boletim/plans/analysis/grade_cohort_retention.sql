-- Each grade's enrolment against the next grade's in the next year, by municipality.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(co_municipio) AS id_municipio
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
), cohort AS (
    SELECT
        ano_censo,
        id_municipio,
        tp_serie::INTEGER AS grade,
        sum(qt_mat_bas::DECIMAL(18, 4))::DOUBLE AS enrolment
    FROM matricula JOIN school ON ano_censo = nu_ano_censo AND id_escola = co_entidade
    WHERE id_municipio IS NOT NULL
        AND regexp_full_match(tp_serie, '[1-9]|1[012]')
        AND regexp_full_match(qt_mat_bas, ' *[+-]?\d{1,14}(\.\d{1,4})? *')
    GROUP BY ALL
)
SELECT
    cohort.*,
    later.enrolment AS next_enrolment,
    later.enrolment / nullif(cohort.enrolment, 0) AS retention
FROM cohort LEFT JOIN cohort AS later
    ON later.id_municipio = cohort.id_municipio
    AND later.grade = cohort.grade + 1
    AND later.ano_censo::INTEGER = cohort.ano_censo::INTEGER + 1
WHERE cohort.grade <= 11
