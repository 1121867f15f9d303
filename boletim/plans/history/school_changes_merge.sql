-- The school dimension after each school-year's last change.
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
    co_entidade AS id_escola,
    no_entidade AS nome_escola,
    sg_uf AS sigla_uf,
    co_municipio AS id_municipio,
    no_municipio AS nome_municipio,
    tp_dependencia AS id_dependencia_administrativa,
    tp_localizacao AS id_localizacao,
    in_internet AS possui_internet,
    in_biblioteca AS possui_biblioteca,
    in_laboratorio_informatica AS possui_laboratorio_informatica,
    in_laboratorio_ciencias AS possui_laboratorio_ciencias,
    in_agua_potavel AS possui_agua_potavel,
    in_energia_rede_publica AS possui_energia_rede_publica,
    change_id
FROM corrected
