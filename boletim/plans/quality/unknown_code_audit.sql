-- The codes that miss their lookup, with the schools and students behind them.
WITH coded AS (
    SELECT
        *,
        'dim_dependencia_administrativa' AS dimension_name,
        tp_dependencia AS code_value,
        MAP {'1': 'federal', '2': 'estadual', '3': 'municipal', '4': 'privada'} AS labels
    FROM escola
    UNION ALL
    SELECT *, 'dim_localizacao', tp_localizacao, MAP {'1': 'urbana', '2': 'rural'} FROM escola
), unknown AS (
    SELECT DISTINCT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        dimension_name,
        code_value,
        labels[ltrim(trim(code_value, ' '), '0')] AS likely_label
    FROM coded
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
        AND labels[code_value] IS NULL
), enrolled AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        sum(try_cast(
            regexp_extract(qt_mat_bas, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DECIMAL(18, 4)
        )) AS enrolment
    FROM matricula
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
)
SELECT
    dimension_name,
    ano_censo,
    code_value,
    likely_label,
    count(*) AS schools,
    sum(enrolment)::DOUBLE AS enrolment
FROM unknown LEFT JOIN enrolled USING (ano_censo, id_escola)
GROUP BY ALL
