"""DuckDB reference SQL for the loading queries. Workbook queries are omitted because SQL cannot parse workbooks."""

from tallymart.queries.inputs_sql import SALES_COLUMNS, COMMON_CTES

FILE_MANIFEST = """
SELECT folder, file_name, octet_length(file_bytes) AS length, uploaded_at AS modified, uploads,
    count(*) OVER (PARTITION BY folder, file_bytes) - 1 AS copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY folder, file_name) AS uploads
    FROM (SELECT 'sales' AS folder, * FROM sales_workbooks UNION ALL SELECT 'goals', * FROM goal_files)
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY folder, file_name))
"""

RAW_GOALS_LOAD = f"""{COMMON_CTES}
SELECT file_name, brand_desc, goal_raw, year_raw FROM goal_lines
WHERE upload_id IN (SELECT max(upload_id) FROM goal_files GROUP BY file_name)
"""

POSTAL_REQUEST_LIST = f"""{COMMON_CTES}
SELECT zip_code, 'https://postal.example/ws/' || zip_code || '/json/' AS url,
    count(DISTINCT zip_raw) AS spellings, count(*) AS sale_count
FROM sales WHERE length(zip_code) = 8 GROUP BY zip_code
"""

POSTAL_LOOKUP = f"{COMMON_CTES} SELECT * FROM lookups"

SALES_FLAT = f"{COMMON_CTES} SELECT {SALES_COLUMNS}, sale_date, packaging, year, goal, zip_code, city, state FROM flat"
