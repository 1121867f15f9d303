-- Enrolment by year and state, before and after all corrections.
WITH latest AS (
    SELECT *
    FROM matricula_changes
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
        AND co_unidade IS NOT NULL AND tp_serie IS NOT NULL
        AND (
            change_kind = 'D' OR qt_mat_bas IS NULL
            OR regexp_full_match(qt_mat_bas, ' *[+-]?\d{1,14}(\.\d{1,4})? *')
        )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nu_ano_censo, co_entidade, co_unidade, tp_serie
        ORDER BY last_modified DESC, change_id DESC
    )
), corrected AS (
    SELECT * FROM matricula ANTI JOIN latest USING (nu_ano_censo, co_entidade, co_unidade, tp_serie)
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
    UNION ALL BY NAME
    SELECT * FROM latest WHERE change_kind = 'U'
), school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(sg_uf) AS sigla_uf
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        sum(try_cast(
            regexp_extract(qt_mat_bas, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4)
        )) AS original
    FROM matricula
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
), amended AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        sum(try_cast(
            regexp_extract(qt_mat_bas, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4)
        )) AS revised
    FROM corrected
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
)
SELECT
    ano_censo,
    sigla_uf,
    coalesce(sum(original), 0)::DOUBLE AS original_enrolment,
    coalesce(sum(revised), 0)::DOUBLE AS enrolment
FROM school
LEFT JOIN reported USING (ano_censo, id_escola)
LEFT JOIN amended USING (ano_censo, id_escola)
GROUP BY ALL
