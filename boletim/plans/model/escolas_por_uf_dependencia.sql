-- Distinct schools by year, state and dependency.
SELECT
    nu_ano_censo AS ano_censo,
    sg_uf AS sigla_uf,
    CASE tp_dependencia
        WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual'
        WHEN '3' THEN 'municipal' WHEN '4' THEN 'privada'
    END AS dependencia_administrativa,
    count(DISTINCT co_entidade) AS quantidade_escolas
FROM escola
WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
GROUP BY ALL
