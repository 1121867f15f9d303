-- What each year of each mapped table holds after a full build.
WITH mapped AS (
    SELECT 'dim_escola' AS table_name, nu_ano_censo, co_entidade, [
        co_entidade, no_entidade, sg_uf, co_municipio, no_municipio, tp_dependencia, tp_localizacao,
        in_internet, in_biblioteca, in_laboratorio_informatica, in_laboratorio_ciencias,
        in_agua_potavel, in_energia_rede_publica
    ] AS cells
    FROM escola
    UNION ALL
    SELECT 'dim_docente' AS table_name, nu_ano_censo, co_entidade, [co_entidade] AS cells
    FROM docente
    UNION ALL
    SELECT 'dim_turma' AS table_name, nu_ano_censo, co_entidade, [co_entidade, qt_tur_bas] AS cells
    FROM turma
    UNION ALL
    SELECT 'fato_matricula', nu_ano_censo, co_entidade, [co_entidade, qt_mat_bas] AS cells
    FROM matricula
)
SELECT
    table_name,
    nu_ano_censo AS ano_censo,
    count(*) AS row_count,
    count(DISTINCT co_entidade) AS school_count,
    count(*) AS key_count,
    sum(len(cells) - list_count(cells))::BIGINT AS null_cells
FROM mapped
WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
GROUP BY ALL
