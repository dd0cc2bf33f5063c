"""DuckDB reference SQL that fully recomputes the expected table contents after each maintenance query."""

from tallymart.queries.inputs_sql import (
    DIMENSION_COLUMNS,
    COMMON_CTES,
    validate_goals_sql,
    split,
)

_REVISED_GOALS_CTES = f"""
settings AS (
    SELECT *, lag(exact_goal) OVER (PARTITION BY brand_desc, year ORDER BY upload_id NULLS FIRST) AS previous
    FROM (
        SELECT brand_desc, year, exact_goal, NULL::BIGINT AS upload_id FROM goals
        UNION ALL SELECT brand_desc, year, exact_goal, upload_id FROM ({validate_goals_sql("goal_lines", "upload_id,")})
        WHERE verdict = 'usable')),
revised_goals AS (
    SELECT brand_desc, year, last(exact_goal ORDER BY upload_id NULLS FIRST) AS exact_goal,
        max(exact_goal) FILTER (upload_id IS NULL) AS staged_goal, max(upload_id) AS last_upload_id,
        count(upload_id) FILTER (exact_goal IS DISTINCT FROM previous) AS changes
    FROM settings GROUP BY brand_desc, year)
"""

OVERWRITE_SCHEMA = f"""{COMMON_CTES}
SELECT material_id, material_type, packaging AS material_packaging, count(*) AS sale_count
FROM filled GROUP BY material_id, material_type, packaging
"""

APPEND_TABLE = f"""{COMMON_CTES}
SELECT if(in_delivery, 2, 1) AS batch, sale_date AS date, brand_id, count(*) AS sale_count,
    sum(amount)::DOUBLE AS amount
FROM dated GROUP BY ALL
"""

UPDATE_WHERE = f"""{COMMON_CTES}
SELECT customer_id, brand_desc, sale_date, amount,
    if(goal IS NULL AND brand_desc <> 'N/A', -1, year) AS year,
    if(goal IS NULL AND brand_desc <> 'N/A', 0, goal) AS goal
FROM flat
"""

DIM_CUSTOMER_UPSERT = f"""{COMMON_CTES}
SELECT customer_id, zip_code, sk_customer, if(is_new, NULL, sk_customer) AS sk_before, is_new, last_loaded
FROM (
    SELECT *, row_number() OVER (ORDER BY is_new, customer_id NULLS FIRST, zip_code NULLS FIRST) - 1 AS sk_customer
    FROM (
        SELECT customer_id, zip_code, bool_and(in_delivery) AS is_new, max(loaded_at) AS last_loaded
        FROM sales GROUP BY ALL))
"""

FACT_SALES_MERGE = f"{COMMON_CTES} SELECT date, {DIMENSION_COLUMNS}, goal_year, amount::DOUBLE AS amount, action FROM fact"

CUSTOMER_TRAILING_REFRESH = f"{COMMON_CTES} SELECT * FROM customer_trailing"

SALES_FLAT_BACKFILL = f"""{COMMON_CTES}
SELECT month, count(*) FILTER (NOT in_delivery) AS rows_before, count(*) AS rows_after,
    bool_or(in_delivery) AS touched, sum(amount)::DOUBLE AS amount, count(goal) AS with_goal, count(state) AS with_state
FROM flat GROUP BY month
"""

POSTAL_CACHE_REFRESH = f"""{COMMON_CTES}
SELECT zip_code, city, state, status, bool_and(in_delivery) AS is_new,
    status <> 'invalid' AND bool_or(in_delivery) AND (bool_and(in_delivery) OR status = 'error') AS asked
FROM sales JOIN lookups USING (zip_code) GROUP BY zip_code, city, state, status
"""

GOAL_REVISION_UPSERT = f"""{COMMON_CTES}, {_REVISED_GOALS_CTES}
SELECT brand_desc, year, exact_goal::DOUBLE AS goal, staged_goal::DOUBLE AS staged_goal, last_upload_id, changes
FROM revised_goals
"""

GOAL_ALLOCATION_REFRESH = f"""{COMMON_CTES}, {_REVISED_GOALS_CTES}
SELECT new.customer_id, new.zip_code, new.brand_id, new.brand_desc, new.year, new.share,
    new.exact_goal::DOUBLE AS goal, old.part_cents / 100 AS old_customer_goal, new.part_cents / 100 AS customer_goal
FROM ({split("member_volumes", "revised_goals")}) AS new
LEFT JOIN allocation AS old
    ON old.brand_desc = new.brand_desc AND old.year = new.year AND old.brand_id IS NOT DISTINCT FROM new.brand_id
    AND old.customer_id IS NOT DISTINCT FROM new.customer_id AND old.zip_code IS NOT DISTINCT FROM new.zip_code
WHERE new.exact_goal IS DISTINCT FROM new.staged_goal
"""
