-- Each new code's nearest name among the codes that its municipality lost the year before.
WITH school AS (
    SELECT
        nu_ano_censo AS ano_censo,
        co_entidade AS id_escola,
        max(co_municipio) AS municipality,
        nullif(trim(lower(max(no_entidade)), ' '), '') AS name
    FROM escola
    WHERE regexp_full_match(nu_ano_censo, '[0-9]{4}') AND co_entidade IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT
        *,
        ano_censo = min(ano_censo) OVER (PARTITION BY id_escola) AS is_first,
        ano_censo = max(ano_censo) OVER (PARTITION BY id_escola) AS is_last
    FROM school
), candidates AS (
    SELECT
        fresh.id_escola,
        fresh.ano_censo,
        gone.id_escola AS previous_code,
        split(fresh.name, '') AS new_letters,
        split(gone.name, '') AS old_letters,
        list_sort(list_distinct(new_letters || old_letters)) AS alphabet
    FROM spans AS fresh JOIN spans AS gone
        ON fresh.municipality = gone.municipality
        AND fresh.ano_censo::INTEGER = gone.ano_censo::INTEGER + 1
    WHERE fresh.is_first AND gone.is_last AND abs(length(fresh.name) - length(gone.name)) <= 3
)
SELECT
    id_escola,
    ano_censo,
    previous_code,
    -- levenshtein counts bytes, so each letter is first given a code of one byte.
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN new_letters], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN old_letters], '')
    )::INTEGER AS edit_distance
FROM candidates
WHERE edit_distance <= 3
QUALIFY 1 = row_number() OVER (PARTITION BY id_escola ORDER BY edit_distance, previous_code)
