-- School-years with several rows. Wrapping a value in a list makes null count as a value.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        count(*) AS row_count,
        count(DISTINCT [
            no_entidade,
            sg_uf,
            co_municipio,
            no_municipio,
            tp_dependencia,
            tp_localizacao,
            in_internet,
            in_biblioteca,
            in_laboratorio_informatica,
            in_laboratorio_ciencias,
            in_agua_potavel,
            in_energia_rede_publica
        ]) AS distinct_rows,
        concat_ws(
            ',',
            CASE WHEN count(DISTINCT [co_municipio]) > 1 THEN 'co_municipio' END,
            CASE WHEN count(DISTINCT [in_agua_potavel]) > 1 THEN 'in_agua_potavel' END,
            CASE WHEN count(DISTINCT [in_biblioteca]) > 1 THEN 'in_biblioteca' END,
            CASE WHEN count(DISTINCT [in_energia_rede_publica]) > 1
                THEN 'in_energia_rede_publica' END,
            CASE WHEN count(DISTINCT [in_internet]) > 1 THEN 'in_internet' END,
            CASE WHEN count(DISTINCT [in_laboratorio_ciencias]) > 1
                THEN 'in_laboratorio_ciencias' END,
            CASE WHEN count(DISTINCT [in_laboratorio_informatica]) > 1
                THEN 'in_laboratorio_informatica' END,
            CASE WHEN count(DISTINCT [no_entidade]) > 1 THEN 'no_entidade' END,
            CASE WHEN count(DISTINCT [no_municipio]) > 1 THEN 'no_municipio' END,
            CASE WHEN count(DISTINCT [sg_uf]) > 1 THEN 'sg_uf' END,
            CASE WHEN count(DISTINCT [tp_dependencia]) > 1 THEN 'tp_dependencia' END,
            CASE WHEN count(DISTINCT [tp_localizacao]) > 1 THEN 'tp_localizacao' END
        ) AS differing_columns
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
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
SELECT school.*, ((row_count - 1) * coalesce(enrolment, 0))::DOUBLE AS surplus_enrolments
FROM school LEFT JOIN enrolled USING (ano_censo, id_escola)
WHERE row_count > 1
