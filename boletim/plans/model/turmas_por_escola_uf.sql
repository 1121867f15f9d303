-- Classes in all and per school, by year and state.
WITH totals AS (
    SELECT
        nu_ano_censo AS ano_censo,
        sg_uf AS sigla_uf,
        sum(qt_tur_bas::DECIMAL(18, 4)) AS classes,
        count(DISTINCT co_entidade) AS schools
    FROM turma JOIN escola USING (nu_ano_censo, co_entidade)
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
    GROUP BY ALL
)
SELECT
    ano_censo,
    sigla_uf,
    classes::DOUBLE AS quantidade_turmas,
    schools AS quantidade_escolas,
    sign(classes) * sign(schools) * (
        (abs(classes) * 2000000 + abs(schools) * 10000)::HUGEINT
        // nullif(abs(schools) * 20000, 0)::HUGEINT
    ) / 100 AS media_turmas_por_escola
FROM totals
