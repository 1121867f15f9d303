-- Runs of consecutive years with equal values: year minus row number is constant within a run.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(no_entidade) AS nome_escola,
        max(sg_uf) AS sigla_uf,
        max(tp_dependencia) AS id_dependencia_administrativa,
        max(tp_localizacao) AS id_localizacao,
        max(in_internet) AS possui_internet,
        max(in_biblioteca) AS possui_biblioteca,
        max(in_laboratorio_informatica) AS possui_laboratorio_informatica,
        max(in_laboratorio_ciencias) AS possui_laboratorio_ciencias,
        max(in_agua_potavel) AS possui_agua_potavel,
        max(in_energia_rede_publica) AS possui_energia_rede_publica
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, ano_censo::INTEGER - row_number() OVER (
        PARTITION BY
            id_escola,
            nome_escola,
            sigla_uf,
            id_dependencia_administrativa,
            id_localizacao,
            possui_internet,
            possui_biblioteca,
            possui_laboratorio_informatica,
            possui_laboratorio_ciencias,
            possui_agua_potavel,
            possui_energia_rede_publica
        ORDER BY ano_censo
    ) AS run
    FROM school
), runs AS (
    SELECT
        * EXCLUDE (ano_censo),
        min(ano_censo)::INTEGER AS valid_from,
        max(ano_censo)::INTEGER AS valid_to
    FROM numbered
    GROUP BY ALL
)
SELECT
    id_escola,
    (row_number() OVER (PARTITION BY id_escola ORDER BY valid_from))::INTEGER AS version_no,
    valid_from,
    valid_to,
    valid_to = max(valid_to) OVER () AS is_current,
    * EXCLUDE (id_escola, run, valid_from, valid_to)
FROM runs
