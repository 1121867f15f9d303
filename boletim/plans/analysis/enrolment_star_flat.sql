-- Every pair of an enrolment row and a row of its school.
SELECT
    nu_ano_censo AS ano_censo,
    co_entidade AS id_escola,
    no_entidade AS nome_escola,
    sg_uf AS sigla_uf,
    co_municipio AS id_municipio,
    CASE tp_dependencia
        WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual'
        WHEN '3' THEN 'municipal' WHEN '4' THEN 'privada'
    END AS dependencia_administrativa,
    CASE tp_localizacao WHEN '1' THEN 'urbana' WHEN '2' THEN 'rural' END AS localizacao,
    try_cast(regexp_extract(qt_mat_bas, '^ *[+-]?\d{1,14}(\.\d{1,4})? *$') AS DOUBLE)
        AS quantidade_matriculas
FROM matricula JOIN escola USING (nu_ano_censo, co_entidade)
WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}')
