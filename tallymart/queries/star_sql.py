"""DuckDB reference SQL for the star schema queries."""

from tallymart.queries.inputs_sql import DIMENSION_COLUMNS, COMMON_CTES


def _null_safe_equals_sql(left: str, right: str, columns: str) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


_CONTROL_TOTALS_SQL = """
SELECT 'dim_calendar' AS table_name, count(*) AS row_count, NULL::DOUBLE AS total FROM calendar
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_address', count(*), NULL FROM dim_address
UNION ALL SELECT 'dim_material', count(*), NULL FROM dim_material
UNION ALL SELECT 'dim_brand', count(*), NULL FROM dim_brand
UNION ALL SELECT 'dim_goal', count(*), sum(goal) FROM dim_goal
UNION ALL SELECT 'fact_sales', count(*), sum(amount) FROM fact
UNION ALL SELECT 'fact_customer_trailing', count(*), sum(avg_amount_6m::DECIMAL(28, 2)) FROM customer_trailing
UNION ALL SELECT 'fact_goal_allocation', count(*), sum(part_cents) / 100 FROM allocation
"""

DIM_CALENDAR = f"""{COMMON_CTES}
SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    monthname(date) AS month_name, dayname(date) AS week_day_name, (dayofweek(date) + 1)::INT AS day_of_week,
    week(date)::INT AS week_of_year, quarter(date)::INT AS quarter, (isodow(date) > 5)::INT AS weekend,
    strftime(date, '%Y-%m') AS year_month
FROM calendar
"""

DIM_CUSTOMER = f"{COMMON_CTES} SELECT * FROM dim_customer"
DIM_ADDRESS = f"{COMMON_CTES} SELECT * FROM dim_address"
DIM_MATERIAL = f"{COMMON_CTES} SELECT * FROM dim_material"
DIM_BRAND = f"{COMMON_CTES} SELECT * FROM dim_brand"
DIM_GOAL = f"{COMMON_CTES} SELECT * FROM dim_goal"
SURROGATE_KEY = DIM_CUSTOMER

FACT_SALES = f"""{COMMON_CTES}
SELECT sk_customer, sk_brand, date, sk_material, sk_goal, amount::DOUBLE AS amount,
    c.* EXCLUDE (sk_customer), b.* EXCLUDE (sk_brand), m.* EXCLUDE (sk_material), goal_year, goal
FROM fact
JOIN dim_customer AS c ON {_null_safe_equals_sql("fact", "c", "customer_id, zip_code")}
JOIN dim_brand AS b ON {_null_safe_equals_sql("fact", "b", "brand_id, brand_desc")}
JOIN dim_material AS m ON {_null_safe_equals_sql("fact", "m", "material_id, b2b_status, material_packaging, material_type")}
"""

FACT_CUSTOMER_TRAILING = f"{COMMON_CTES} SELECT * EXCLUDE (action) FROM customer_trailing ORDER BY customer_id"

FACT_GOAL_ALLOCATION = f"""{COMMON_CTES}
SELECT sk_customer, sk_brand, year, volume::DOUBLE AS customer_volume, brand_volume::DOUBLE AS brand_volume,
    share, goal, part_cents / 100 AS customer_goal, c.* EXCLUDE (sk_customer), b.* EXCLUDE (sk_brand)
FROM allocation
JOIN dim_customer AS c ON {_null_safe_equals_sql("allocation", "c", "customer_id, zip_code")}
JOIN dim_brand AS b ON {_null_safe_equals_sql("allocation", "b", "brand_id, brand_desc")}
ORDER BY b.brand_desc, sk_customer, year
"""

CUSTOMERS_PER_YEAR = f"""{COMMON_CTES}
SELECT year, count(DISTINCT (customer_id, zip_code)) AS customers FROM dated GROUP BY year ORDER BY year DESC
"""

DENORMALIZE_FACT = f"""{COMMON_CTES}
SELECT date, {DIMENSION_COLUMNS}, coalesce(city, 'N/A') AS city, coalesce(state, 'N/A') AS state, year,
    quarter(date)::INT AS quarter, strftime(date, '%Y-%m') AS year_month, (isodow(date) > 5)::INT AS weekend,
    goal, amount::DOUBLE AS amount
FROM fact LEFT JOIN lookups USING (zip_code)
"""

VISUAL_REPORT_FEED = f"""{COMMON_CTES},
wide AS (
    SELECT fact.*, coalesce(city, 'N/A') AS city, coalesce(state, 'N/A') AS state
    FROM fact LEFT JOIN lookups USING (zip_code))
SELECT data_set, row_count, (SELECT sum(amount) FROM fact)::DOUBLE AS amount
FROM (
    SELECT 'sales_by_brand_month', count(DISTINCT (year, month(date), brand_desc)) FROM wide
    UNION ALL SELECT 'sales_by_brand_state', count(DISTINCT (year, brand_desc, state)) FROM wide
    UNION ALL SELECT 'sales_by_city', count(DISTINCT (year, state, city)) FROM wide
    UNION ALL SELECT 'sales_by_material_type', count(DISTINCT (year, quarter(date), material_type, b2b_status))
        FROM wide
    UNION ALL SELECT 'goal_attainment', count(*)
        FROM (SELECT brand_desc, year FROM wide UNION SELECT brand_desc, year FROM dim_goal WHERE sk_goal >= 0)
) AS data_sets(data_set, row_count)
"""

MART_BUILD = f"{COMMON_CTES} {_CONTROL_TOTALS_SQL}"

WAREHOUSE_RESTART = f"""{COMMON_CTES}
SELECT table_name, row_count, if(table_name = 'fact_sales', total, NULL) AS total,
    if(table_name LIKE 'fact%', 2, 1) AS finished_in_run
FROM ({_CONTROL_TOTALS_SQL})
UNION ALL SELECT 'sales_flat', count(*), sum(amount), 1 FROM sales
"""

LAYER_RECONCILIATION = f"""{COMMON_CTES}
SELECT year, count(*) AS staged_rows, count(*) AS flat_rows,
    coalesce(sum(amount), 0)::DOUBLE AS staged_amount, coalesce(sum(amount), 0)::DOUBLE AS flat_amount,
    coalesce(sum(amount) FILTER (year IS NOT NULL), 0)::DOUBLE AS fact_amount,
    coalesce(sum(amount) FILTER (year IS NOT NULL AND goal IS NULL), 0)::DOUBLE AS no_goal_amount,
    coalesce(sum(amount) FILTER (goal IS NOT NULL), 0)::DOUBLE AS allocated_volume
FROM filled LEFT JOIN goals USING (brand_desc, year) GROUP BY year
"""
