-- Schools and students without each facility, by year and state.
WITH answers AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        flag_name,
        max(sg_uf) AS sigla_uf,
        count(*) FILTER (given = '1') = 0 AS lacks
    FROM escola UNPIVOT INCLUDE NULLS (given FOR flag_name IN (
        in_internet, in_biblioteca, in_laboratorio_informatica, in_laboratorio_ciencias,
        in_agua_potavel, in_energia_rede_publica
    ))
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
), totals AS (
    SELECT
        ano_censo,
        sigla_uf,
        flag_name,
        count(*) FILTER (lacks) AS schools_without,
        coalesce(sum(enrolment) FILTER (lacks), 0) AS affected,
        coalesce(sum(enrolment), 0) AS everyone
    FROM answers LEFT JOIN enrolled USING (ano_censo, id_escola)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (affected, everyone),
    affected::DOUBLE AS students_without,
    everyone::DOUBLE AS students,
    sign(affected) * sign(everyone) * (
        (abs(affected) * 200000000 + abs(everyone) * 10000)::HUGEINT
        // nullif(abs(everyone) * 20000, 0)::HUGEINT
    ) / 100 AS percent_without
FROM totals
