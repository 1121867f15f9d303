-- Each school-year's enrolment against its earlier years and against the whole year.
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
)
SELECT
    later.ano_censo,
    later.id_escola,
    later.enrolment::DOUBLE AS enrolment,
    earlier.enrolment::DOUBLE AS previous_enrolment,
    (later.enrolment - earlier.enrolment)::DOUBLE / nullif(earlier.enrolment, 0)::DOUBLE AS growth,
    avg(later.enrolment::DOUBLE) OVER (
        PARTITION BY later.id_escola ORDER BY later.ano_censo::INTEGER RANGE 2 PRECEDING
    ) AS three_year_mean,
    later.enrolment::DOUBLE
        / nullif(sum(later.enrolment) OVER (PARTITION BY later.ano_censo), 0)::DOUBLE
        AS national_share
FROM enrolled AS later LEFT JOIN enrolled AS earlier
    ON later.id_escola = earlier.id_escola
    AND later.ano_censo::INTEGER = earlier.ano_censo::INTEGER + 1
