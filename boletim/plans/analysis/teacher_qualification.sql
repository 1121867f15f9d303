-- Each subset of teachers as a share of the rows that give a plausible figure for it.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(sg_uf) AS sigla_uf,
        CASE max(tp_localizacao) WHEN '1' THEN 'urbana' WHEN '2' THEN 'rural' END AS localizacao
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
), parsed AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        try_cast(
            regexp_extract(COLUMNS('^qt_'), '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4)
        )
    FROM docente
), totals AS (
    SELECT
        ano_censo,
        sigla_uf,
        localizacao,
        sum(qt_doc_bas)::DOUBLE AS total,
        sum(qt_doc_superior) FILTER (qt_doc_superior BETWEEN 0 AND qt_doc_bas)
            AS with_degree,
        sum(qt_doc_bas) FILTER (qt_doc_superior BETWEEN 0 AND qt_doc_bas)
            AS with_degree_base,
        sum(qt_doc_efetivo) FILTER (qt_doc_efetivo BETWEEN 0 AND qt_doc_bas)
            AS permanent,
        sum(qt_doc_bas) FILTER (qt_doc_efetivo BETWEEN 0 AND qt_doc_bas)
            AS permanent_base
    FROM school JOIN parsed USING (ano_censo, id_escola)
    GROUP BY ALL
)
SELECT
    ano_censo,
    sigla_uf,
    localizacao,
    total,
    sign(with_degree) * sign(with_degree_base) * (
        (abs(with_degree) * 200000000 + abs(with_degree_base) * 10000)::HUGEINT
        // nullif(abs(with_degree_base) * 20000, 0)::HUGEINT
    ) / 100 AS percent_with_degree,
    sign(permanent) * sign(permanent_base) * (
        (abs(permanent) * 200000000 + abs(permanent_base) * 10000)::HUGEINT
        // nullif(abs(permanent_base) * 20000, 0)::HUGEINT
    ) / 100 AS percent_permanent
FROM totals
