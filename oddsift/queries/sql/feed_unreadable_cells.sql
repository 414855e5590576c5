SELECT column_name, count(*) AS failed_cells
FROM (SELECT unnest(string_split(failed_columns, ',')) AS column_name FROM ${feed_typed_load})
WHERE column_name != ''
GROUP BY column_name
