-- Percentages of school rows with each facility. Whole-number division keeps the rounding exact.
SELECT
    nu_ano_censo AS ano_censo,
    sg_uf AS sigla_uf,
    count(DISTINCT co_entidade) AS quantidade_escolas,
    (20000 * count(*) FILTER (in_internet = '1') + count(*)) // (2 * count(*)) / 100
        AS percentual_escolas_com_internet,
    (20000 * count(*) FILTER (in_biblioteca = '1') + count(*)) // (2 * count(*)) / 100
        AS percentual_escolas_com_biblioteca,
    (20000 * count(*) FILTER (in_laboratorio_informatica = '1') + count(*)) // (2 * count(*)) / 100
        AS percentual_escolas_com_laboratorio_informatica,
    (20000 * count(*) FILTER (in_laboratorio_ciencias = '1') + count(*)) // (2 * count(*)) / 100
        AS percentual_escolas_com_laboratorio_ciencias,
    (20000 * count(*) FILTER (in_agua_potavel = '1') + count(*)) // (2 * count(*)) / 100
        AS percentual_escolas_com_agua_potavel,
    (20000 * count(*) FILTER (in_energia_rede_publica = '1') + count(*)) // (2 * count(*)) / 100
        AS percentual_escolas_com_energia_rede_publica
FROM escola
WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
GROUP BY ALL
