-- Counts and the most frequent text of every column of the staging tables that have rows.
WITH cells AS (
    SELECT 'escola' AS table_name, column_name, written
    FROM escola UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'turma' AS table_name, column_name, written
    FROM turma UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'matricula' AS table_name, column_name, written
    FROM matricula UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'docente' AS table_name, column_name, written
    FROM docente UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(written) OVER (PARTITION BY table_name, column_name, written) AS frequency
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(written) AS null_count,
    count(*) FILTER (written = '') AS empty_count,
    count(DISTINCT written) AS distinct_count,
    max(length(written))::INTEGER AS max_length,
    first(written ORDER BY frequency DESC, written) AS top_value,
    max(frequency) AS top_count
FROM counted
GROUP BY ALL
