-- Staged against joined totals, from the number of school rows that each fact row matches.
WITH fact AS (
    SELECT 'turma' AS table_name, nu_ano_censo, co_entidade, qt_tur_bas AS written FROM turma
    UNION ALL
    SELECT 'matricula', nu_ano_censo, co_entidade, qt_mat_bas FROM matricula
    UNION ALL
    SELECT 'docente', nu_ano_censo, co_entidade, qt_doc_bas FROM docente
), matched AS (
    SELECT
        *,
        coalesce(
            try_cast(regexp_extract(written, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4)),
            0
        ) AS amount,
        (
            SELECT count(*) FROM escola
            WHERE escola.nu_ano_censo = fact.nu_ano_censo AND escola.co_entidade = fact.co_entidade
        ) AS matches
    FROM fact
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
)
SELECT
    table_name,
    nu_ano_censo AS ano_censo,
    count(*) AS fact_rows,
    sum(amount)::DOUBLE AS source_total,
    count(*) FILTER (matches = 0) AS orphan_rows,
    coalesce(sum(amount) FILTER (matches = 0), 0)::DOUBLE AS orphan_total,
    sum(amount * greatest(matches - 1, 0))::DOUBLE AS surplus_total,
    sum(amount * matches)::DOUBLE AS joined_total,
    (
        SELECT count(DISTINCT co_entidade) FROM escola
        WHERE escola.nu_ano_censo = matched.nu_ano_censo AND NOT EXISTS (
            SELECT 1 FROM fact
            WHERE fact.table_name = matched.table_name
                AND fact.nu_ano_censo = escola.nu_ano_censo
                AND fact.co_entidade = escola.co_entidade
        )
    ) AS schools_without_facts
FROM matched
GROUP BY table_name, nu_ano_censo
