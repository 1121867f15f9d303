-- Distinct schools by year, state and location.
SELECT
    nu_ano_censo AS ano_censo,
    sg_uf AS sigla_uf,
    CASE tp_localizacao WHEN '1' THEN 'urbana' WHEN '2' THEN 'rural' END AS localizacao,
    count(DISTINCT co_entidade) AS quantidade_escolas
FROM escola
WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
GROUP BY ALL
