-- The teacher rows that outlast a purge of 2025.
SELECT * FROM docente WHERE nu_ano_censo IS DISTINCT FROM '2025'
