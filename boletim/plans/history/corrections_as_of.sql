-- Each enrolment correction with its school as it stood at the time of the edit.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(sg_uf) AS sg_uf,
        max(tp_dependencia) AS tp_dependencia
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
)
SELECT
    correction.change_id,
    edit.change_id AS school_change_id,
    CASE
        WHEN edit.change_kind = 'U' THEN 'change'
        WHEN edit.change_kind = 'D' THEN 'deleted'
        WHEN school.id_escola IS NOT NULL THEN 'staging'
        ELSE 'unknown'
    END AS basis,
    CASE basis WHEN 'change' THEN edit.sg_uf WHEN 'staging' THEN school.sg_uf END AS sg_uf,
    CASE basis WHEN 'change' THEN edit.tp_dependencia WHEN 'staging' THEN school.tp_dependencia END
        AS tp_dependencia
FROM matricula_changes AS correction
LEFT JOIN escola_changes AS edit
    ON edit.nu_ano_censo = correction.nu_ano_censo
    AND edit.co_entidade = correction.co_entidade
    AND edit.last_modified <= correction.last_modified
    AND regexp_full_match(edit.nu_ano_censo, '[0-9]{4}')
LEFT JOIN school
    ON school.ano_censo = correction.nu_ano_censo AND school.id_escola = correction.co_entidade
QUALIFY 1 = row_number() OVER (
    PARTITION BY correction.change_id ORDER BY edit.last_modified DESC, edit.change_id DESC
)
