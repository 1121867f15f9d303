-- How each facility's answer moved between consecutive years of a school.
WITH answers AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        flag_name,
        max(sg_uf) AS sigla_uf,
        CASE WHEN bool_or(given = '1') THEN 'yes' WHEN bool_or(given = '0') THEN 'no' END AS says
    FROM escola UNPIVOT INCLUDE NULLS (given FOR flag_name IN (
        in_internet, in_biblioteca, in_laboratorio_informatica, in_laboratorio_ciencias,
        in_agua_potavel, in_energia_rede_publica
    ))
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
)
SELECT
    later.ano_censo,
    later.sigla_uf,
    later.flag_name,
    count(*) FILTER (earlier.says = 'no' AND later.says = 'yes') AS gained,
    count(*) FILTER (earlier.says = 'yes' AND later.says = 'no') AS lost,
    count(*) FILTER (earlier.says = 'yes' AND later.says = 'yes') AS kept,
    count(*) FILTER (earlier.says = 'no' AND later.says = 'no') AS lacking,
    count(*) FILTER (earlier.says IS NULL OR later.says IS NULL) AS undetermined
FROM answers AS later JOIN answers AS earlier
    ON later.id_escola = earlier.id_escola
    AND later.flag_name = earlier.flag_name
    AND later.ano_censo::INTEGER = earlier.ano_censo::INTEGER + 1
GROUP BY ALL
