-- Updates that answer 0 for a utility directly after an update that answered 1.
WITH answers AS (
    SELECT DISTINCT
        change_id, change_kind, last_modified, nu_ano_censo, co_entidade, flag_name, given
    FROM escola_changes UNPIVOT INCLUDE NULLS (
        given FOR flag_name IN (in_internet, in_agua_potavel, in_energia_rede_publica)
    )
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
)
SELECT
    change_id,
    flag_name,
    nu_ano_censo AS ano_censo,
    co_entidade AS id_escola,
    last_modified,
    lag(change_id) OVER history AS previous_change_id
FROM answers
WINDOW history AS (
    PARTITION BY nu_ano_censo, co_entidade, flag_name ORDER BY last_modified, change_id
)
QUALIFY change_kind || given = 'U0' AND lag(change_kind || given) OVER history = 'U1'
