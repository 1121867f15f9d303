-- Networks found by walking down from the top schools, which never enters a circle.
WITH RECURSIVE school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        nullif(max(co_escola_sede), co_entidade) AS head
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY 1, 2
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
), walked AS (
    SELECT school.ano_censo, school.id_escola, school.id_escola AS top_school, 0 AS depth
    FROM school ANTI JOIN school AS above
        ON above.ano_censo = school.ano_censo AND above.id_escola = school.head
    UNION ALL
    SELECT school.ano_censo, school.id_escola, top_school, depth + 1
    FROM walked JOIN school
        ON walked.ano_censo = school.ano_censo AND walked.id_escola = school.head
), network AS (
    SELECT
        ano_censo,
        top_school,
        count(*) AS network_schools,
        coalesce(sum(enrolment), 0)::DOUBLE AS network_enrolment
    FROM walked LEFT JOIN enrolled USING (ano_censo, id_escola)
    GROUP BY ALL
)
SELECT ano_censo, id_escola, top_school, depth, network_schools, network_enrolment
FROM school
LEFT JOIN walked USING (ano_censo, id_escola)
LEFT JOIN network USING (ano_censo, top_school)
