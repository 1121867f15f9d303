-- The last change of each school-year, and how many it has had.
SELECT
    nu_ano_censo,
    co_entidade,
    no_entidade,
    sg_uf,
    co_municipio,
    no_municipio,
    tp_dependencia,
    tp_localizacao,
    in_internet,
    in_biblioteca,
    in_laboratorio_informatica,
    in_laboratorio_ciencias,
    in_agua_potavel,
    in_energia_rede_publica,
    change_id,
    change_kind,
    last_modified,
    count(DISTINCT change_id) OVER (PARTITION BY nu_ano_censo, co_entidade) AS version_count
FROM escola_changes
WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY nu_ano_censo, co_entidade
    ORDER BY last_modified DESC, change_id DESC
)
