-- Students per class, for the years and states that have both totals.
WITH enrolled AS (
    SELECT nu_ano_censo, sg_uf, sum(qt_mat_bas::DECIMAL(18, 4)) AS enrolment
    FROM matricula JOIN escola USING (nu_ano_censo, co_entidade)
    GROUP BY ALL
), taught AS (
    SELECT nu_ano_censo, sg_uf, sum(qt_tur_bas::DECIMAL(18, 4)) AS classes
    FROM turma JOIN escola USING (nu_ano_censo, co_entidade)
    GROUP BY ALL
)
SELECT
    nu_ano_censo AS ano_censo,
    sg_uf AS sigla_uf,
    enrolment::DOUBLE AS quantidade_matriculas,
    classes::DOUBLE AS quantidade_turmas,
    sign(enrolment) * sign(classes) * (
        (abs(enrolment) * 2000000 + abs(classes) * 10000)::HUGEINT
        // nullif(abs(classes) * 20000, 0)::HUGEINT
    ) / 100 AS razao_alunos_por_turma
FROM enrolled JOIN taught USING (nu_ano_censo, sg_uf)
WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
