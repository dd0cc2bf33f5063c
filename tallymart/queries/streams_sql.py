"""DuckDB SQL for the expected contents of the streaming output tables after all sales are processed."""

from tallymart.queries.inputs_sql import SALES_COLUMNS, COMMON_CTES
from tallymart.queries.star_sql import CUSTOMERS_PER_YEAR, FACT_CUSTOMER_TRAILING

STREAM_SALES_FLAT = f"""{COMMON_CTES}
SELECT {SALES_COLUMNS}, sale_date, packaging, year, goal, zip_code, city, state, loaded_at FROM flat
"""

STREAM_DROP_RESENT_SALES = f"""
SELECT * FROM (SELECT DISTINCT * FROM staged_sales)
QUALIFY coalesce(
    lag(loaded_at) OVER (PARTITION BY {SALES_COLUMNS} ORDER BY loaded_at) < loaded_at - INTERVAL 720 HOUR, true)
"""

STREAM_DAILY_SALES = f"""{COMMON_CTES}
SELECT sale_date AS date, brand_id, material_type, count(*) AS sale_count, sum(amount)::DOUBLE AS amount,
    coalesce(sum(amount) FILTER (b2b_status), 0)::DOUBLE AS b2b_amount
FROM filled WHERE sale_date IS NOT NULL GROUP BY ALL
"""

STREAM_CUSTOMER_TRAILING = FACT_CUSTOMER_TRAILING

STREAM_CUSTOMERS_PER_YEAR = CUSTOMERS_PER_YEAR

STREAM_GOAL_ALERTS = f"""{COMMON_CTES}
SELECT brand_desc, year, goal, sum(amount)::DOUBLE AS volume,
    min(loaded_at) FILTER (so_far >= exact_goal) AS reached_at,
    (arg_min(so_far, loaded_at) FILTER (so_far >= exact_goal))::DOUBLE AS volume_then
FROM (
    SELECT *, (sum(amount) OVER (PARTITION BY brand_desc, year ORDER BY loaded_at))::DECIMAL(28, 2) AS so_far
    FROM dated JOIN goals USING (brand_desc, year) WHERE amount IS NOT NULL)
GROUP BY brand_desc, year, goal
"""
