-- Facility coverage once every school correction has been applied.
WITH latest AS (
    SELECT *
    FROM escola_changes
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nu_ano_censo, co_entidade
        ORDER BY last_modified DESC, change_id DESC
    )
), corrected AS (
    SELECT * FROM escola ANTI JOIN latest USING (nu_ano_censo, co_entidade)
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
    UNION ALL BY NAME
    SELECT * FROM latest WHERE change_kind = 'U'
)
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
FROM corrected
GROUP BY ALL
