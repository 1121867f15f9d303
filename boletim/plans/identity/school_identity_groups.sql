-- Each code with all the codes that links lead to from it.
WITH RECURSIVE codes AS (
    SELECT DISTINCT co_entidade AS code FROM escola WHERE co_entidade IS NOT NULL
), links AS (
    SELECT co_entidade AS here, co_entidade_anterior AS there FROM escola
    UNION
    SELECT co_entidade_anterior, co_entidade FROM escola
), reached AS (
    SELECT code AS id_escola, code FROM codes
    UNION
    SELECT id_escola, there FROM reached JOIN links ON here = code
)
SELECT id_escola, min(code) AS identity_code, count(*) AS group_size
FROM reached JOIN codes USING (code)
GROUP BY ALL
