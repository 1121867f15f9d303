-- Every school row with strict types, and the columns that did not convert.
WITH trimmed AS (SELECT nullif(trim(COLUMNS(*), ' '), '') FROM escola)
SELECT
    try_cast(regexp_extract(nu_ano_censo, '^[0-9]{4}$') AS INTEGER) AS ano_censo,
    try_cast(regexp_extract(co_entidade, '^[0-9]{1,18}$') AS BIGINT) AS id_escola,
    upper(sg_uf) AS sigla_uf,
    try_cast(regexp_extract(tp_dependencia, '^[1-4]$') AS INTEGER) AS id_dependencia_administrativa,
    try_cast(regexp_extract(tp_localizacao, '^[12]$') AS INTEGER) AS id_localizacao,
    CASE in_internet WHEN '1' THEN true WHEN '0' THEN false END
        AS possui_internet,
    CASE in_biblioteca WHEN '1' THEN true WHEN '0' THEN false END
        AS possui_biblioteca,
    CASE in_laboratorio_informatica WHEN '1' THEN true WHEN '0' THEN false END
        AS possui_laboratorio_informatica,
    CASE in_laboratorio_ciencias WHEN '1' THEN true WHEN '0' THEN false END
        AS possui_laboratorio_ciencias,
    CASE in_agua_potavel WHEN '1' THEN true WHEN '0' THEN false END
        AS possui_agua_potavel,
    CASE in_energia_rede_publica WHEN '1' THEN true WHEN '0' THEN false END
        AS possui_energia_rede_publica,
    nullif(concat_ws(
        ',',
        if(id_escola IS NULL, 'co_entidade', NULL),
        if(in_agua_potavel NOT IN ('0', '1'), 'in_agua_potavel', NULL),
        if(in_biblioteca NOT IN ('0', '1'), 'in_biblioteca', NULL),
        if(in_energia_rede_publica NOT IN ('0', '1'), 'in_energia_rede_publica', NULL),
        if(in_internet NOT IN ('0', '1'), 'in_internet', NULL),
        if(in_laboratorio_ciencias NOT IN ('0', '1'), 'in_laboratorio_ciencias', NULL),
        if(in_laboratorio_informatica NOT IN ('0', '1'), 'in_laboratorio_informatica', NULL),
        if(ano_censo IS NULL, 'nu_ano_censo', NULL),
        if(tp_dependencia NOT IN ('1', '2', '3', '4'), 'tp_dependencia', NULL),
        if(tp_localizacao NOT IN ('1', '2'), 'tp_localizacao', NULL)
    ), '') AS bad_columns
FROM trimmed
