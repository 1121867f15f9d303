-- Schools that open, continue, return and leave, by year and state.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(sg_uf) AS sigla_uf
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
), spaced AS (
    SELECT
        *,
        ano_censo::INTEGER - lag(ano_censo::INTEGER) OVER years AS since_last,
        lead(ano_censo::INTEGER) OVER years - ano_censo::INTEGER AS until_next
    FROM school
    WINDOW years AS (PARTITION BY id_escola ORDER BY ano_censo)
)
SELECT
    ano_censo,
    sigla_uf,
    count(*) AS schools,
    count(*) FILTER (since_last IS NULL) AS opened,
    count(*) FILTER (since_last = 1) AS continued,
    count(*) FILTER (since_last > 1) AS returned,
    CASE WHEN ano_censo < (SELECT max(ano_censo) FROM school)
        THEN count(*) FILTER (until_next IS DISTINCT FROM 1)
    END AS leaving
FROM spaced
GROUP BY ano_censo, sigla_uf
