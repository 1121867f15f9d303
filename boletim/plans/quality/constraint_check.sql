-- Null keys, repeated keys and null school names in the staging tables.
WITH keyed AS (
    SELECT 'escola' AS table_name, *, nu_ano_censo || co_entidade AS whole_key FROM escola
    UNION ALL BY NAME
    SELECT 'turma' AS table_name, *, nu_ano_censo || co_entidade || co_unidade AS whole_key
    FROM turma
    UNION ALL BY NAME
    SELECT 'docente' AS table_name, *, nu_ano_censo || co_entidade || co_unidade AS whole_key
    FROM docente
    UNION ALL BY NAME
    SELECT 'matricula' AS table_name, *,
        nu_ano_censo || co_entidade || co_unidade || tp_serie AS whole_key
    FROM matricula
), suspect AS (
    SELECT if(whole_key IS NULL, 'null_key', 'duplicate_key') AS violation, * FROM keyed
    UNION ALL
    SELECT 'null_label', * FROM keyed WHERE table_name = 'escola' AND no_entidade IS NULL
)
SELECT table_name, violation, nu_ano_censo, co_entidade, co_unidade, tp_serie, count(*) AS row_count
FROM suspect
GROUP BY ALL
HAVING violation <> 'duplicate_key' OR count(*) > 1
