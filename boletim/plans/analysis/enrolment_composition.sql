-- Each subset of students as a share of the rows that give a plausible figure for it.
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
    FROM matricula
), totals AS (
    SELECT
        ano_censo,
        sigla_uf,
        localizacao,
        sum(qt_mat_bas)::DOUBLE AS total,
        sum(qt_mat_fem) FILTER (qt_mat_fem BETWEEN 0 AND qt_mat_bas)
            AS girls,
        sum(qt_mat_bas) FILTER (qt_mat_fem BETWEEN 0 AND qt_mat_bas)
            AS girls_base,
        sum(qt_mat_integral) FILTER (qt_mat_integral BETWEEN 0 AND qt_mat_bas)
            AS full_time,
        sum(qt_mat_bas) FILTER (qt_mat_integral BETWEEN 0 AND qt_mat_bas)
            AS full_time_base,
        sum(qt_mat_transporte) FILTER (qt_mat_transporte BETWEEN 0 AND qt_mat_bas)
            AS transported,
        sum(qt_mat_bas) FILTER (qt_mat_transporte BETWEEN 0 AND qt_mat_bas)
            AS transported_base,
        sum(qt_mat_especial) FILTER (qt_mat_especial BETWEEN 0 AND qt_mat_bas)
            AS special_education,
        sum(qt_mat_bas) FILTER (qt_mat_especial BETWEEN 0 AND qt_mat_bas)
            AS special_education_base
    FROM school JOIN parsed USING (ano_censo, id_escola)
    GROUP BY ALL
)
SELECT
    ano_censo,
    sigla_uf,
    localizacao,
    total,
    sign(girls) * sign(girls_base) * (
        (abs(girls) * 200000000 + abs(girls_base) * 10000)::HUGEINT
        // nullif(abs(girls_base) * 20000, 0)::HUGEINT
    ) / 100 AS percent_girls,
    sign(full_time) * sign(full_time_base) * (
        (abs(full_time) * 200000000 + abs(full_time_base) * 10000)::HUGEINT
        // nullif(abs(full_time_base) * 20000, 0)::HUGEINT
    ) / 100 AS percent_full_time,
    sign(transported) * sign(transported_base) * (
        (abs(transported) * 200000000 + abs(transported_base) * 10000)::HUGEINT
        // nullif(abs(transported_base) * 20000, 0)::HUGEINT
    ) / 100 AS percent_transported,
    sign(special_education) * sign(special_education_base) * (
        (abs(special_education) * 200000000 + abs(special_education_base) * 10000)::HUGEINT
        // nullif(abs(special_education_base) * 20000, 0)::HUGEINT
    ) / 100 AS percent_special_education
FROM totals
