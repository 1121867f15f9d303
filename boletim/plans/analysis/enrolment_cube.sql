-- Schools and enrolments for every subset of state, dependency and location, within each year.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(sg_uf) AS sigla_uf,
        CASE max(tp_dependencia)
            WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual'
            WHEN '3' THEN 'municipal' WHEN '4' THEN 'privada'
        END AS dependencia_administrativa,
        CASE max(tp_localizacao) WHEN '1' THEN 'urbana' WHEN '2' THEN 'rural' END AS localizacao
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
)
SELECT
    ano_censo,
    grouping(sigla_uf, dependencia_administrativa, localizacao)::INTEGER AS rolled_up,
    sigla_uf,
    dependencia_administrativa,
    localizacao,
    count(*) AS schools,
    sum(enrolment)::DOUBLE AS enrolment
FROM school LEFT JOIN enrolled USING (ano_censo, id_escola)
GROUP BY ano_censo, CUBE (sigla_uf, dependencia_administrativa, localizacao)
