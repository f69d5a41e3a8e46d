-- The size, partitions, cluster keys and null cells of the three refreshed tables.
WITH layouts(table_name, partition_count, cluster_keys) AS (
    SELECT 'books', count(DISTINCT [year_bucket]), count(DISTINCT [author]) FROM $loaded_books
    UNION ALL
    SELECT 'users', count(DISTINCT [age_bucket]), count(DISTINCT country) FROM $loaded_users
    UNION ALL
    SELECT 'ratings', 0, 0
)
SELECT
    table_name || '_stg' AS table_name, status, rows_staged AS row_count,
    partition_count, cluster_keys, null_cells
FROM $stage_all_tables JOIN layouts USING (table_name)
