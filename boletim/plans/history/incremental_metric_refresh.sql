-- The school counts at the end of each month, every one computed from scratch.
WITH received AS (
    SELECT *, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS month FROM escola_changes
), months AS (
    SELECT DISTINCT month AS refresh_month FROM received
), latest AS (
    SELECT *
    FROM months JOIN received ON month <= refresh_month
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY refresh_month, nu_ano_censo, co_entidade
        ORDER BY last_modified DESC, change_id DESC
    )
), staged AS (
    SELECT *, unnest((SELECT list(refresh_month) FROM months)) AS refresh_month
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
), corrected AS (
    SELECT * FROM staged ANTI JOIN latest USING (refresh_month, nu_ano_censo, co_entidade)
    UNION ALL BY NAME
    SELECT * FROM latest WHERE change_kind = 'U'
)
SELECT
    refresh_month,
    nu_ano_censo AS ano_censo,
    sg_uf AS sigla_uf,
    CASE tp_dependencia
        WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual'
        WHEN '3' THEN 'municipal' WHEN '4' THEN 'privada'
    END AS dependencia_administrativa,
    count(DISTINCT co_entidade) AS quantidade_escolas
FROM corrected
GROUP BY ALL
