-- Distinct enrolment corrections by UTC day of the edit and census year.
SELECT
    make_timestamp(epoch_us(last_modified))::DATE AS edit_date,
    nu_ano_censo,
    count(*) AS changes,
    count(*) FILTER (change_kind = 'D') AS deletions,
    count(DISTINCT co_entidade) AS schools,
    count(*) FILTER (epoch_us(received_at) - epoch_us(last_modified) > 86400000000) AS late_changes
FROM (SELECT DISTINCT * FROM matricula_changes)
GROUP BY ALL
