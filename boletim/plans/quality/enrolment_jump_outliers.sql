-- School-years whose log growth is over eight median deviations from their year's median.
WITH enrolled AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        sum(try_cast(
            regexp_extract(qt_mat_bas, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4)
        )) AS enrolment
    FROM matricula
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
), grown AS (
    SELECT
        later.ano_censo,
        later.id_escola,
        later.enrolment::DOUBLE AS enrolment,
        earlier.enrolment::DOUBLE AS previous_enrolment,
        ln(later.enrolment::DOUBLE / earlier.enrolment::DOUBLE) AS growth
    FROM enrolled AS later JOIN enrolled AS earlier
        ON later.id_escola = earlier.id_escola
        AND later.ano_censo::INTEGER = earlier.ano_censo::INTEGER + 1
    WHERE later.enrolment > 0 AND earlier.enrolment > 0
), centred AS (
    SELECT *, growth - median(growth) OVER (PARTITION BY ano_censo) AS deviation FROM grown
)
SELECT
    ano_censo,
    id_escola,
    enrolment,
    previous_enrolment,
    deviation / nullif(median(abs(deviation)) OVER (PARTITION BY ano_censo), 0) AS score
FROM centred
QUALIFY abs(score) > 8
