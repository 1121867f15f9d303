-- The enrolment facts after each record's last usable change.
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
)
SELECT nu_ano_censo, co_entidade, co_unidade, tp_serie, qt_mat_bas, change_id FROM corrected
