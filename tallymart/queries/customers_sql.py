"""DuckDB reference SQL for the customer reports."""

from tallymart.queries.inputs_sql import COMMON_CTES

MONTHLY_B2B_SHARE = f"""{COMMON_CTES}
SELECT customer_id, month, b2b_cents / 100 AS b2b_amount, cents / 100 AS total_amount,
    cents / priced / 100 AS mean_amount, if(cents > 0, b2b_cents / cents, 0) AS b2b_share
FROM months
"""

ATTACH_LAST_PURCHASE = f"""{COMMON_CTES}
SELECT customer_id, sale_date, amount, b2b_status, last_purchase,
    (last_purchase - INTERVAL 3 MONTH)::DATE AS start_3m, (last_purchase - INTERVAL 6 MONTH)::DATE AS start_6m,
    coalesce(sales.month > start_3m AND sales.month <= last_purchase, false) AS in_3m,
    coalesce(sales.month > start_6m AND sales.month <= last_purchase, false) AS in_6m
FROM sales JOIN last_purchases USING (customer_id)
"""

TRAILING_HISTORY = f"{COMMON_CTES} SELECT * FROM trailing_by_month"

TOP_CUSTOMERS_PER_BRAND = f"""{COMMON_CTES}
SELECT brand_desc, year, (row_number() OVER (brand ORDER BY volume DESC, customer_id))::INT AS place, customer_id,
    volume::DOUBLE AS volume, if(sum(volume) OVER brand > 0, volume / sum(volume) OVER brand, NULL) AS share
FROM volumes WINDOW brand AS (PARTITION BY brand_desc, year) QUALIFY place <= 10
"""

CUSTOMER_ABC_CLASSES = f"""{COMMON_CTES}
SELECT year, customer_id, volume::DOUBLE AS volume, place, running / total AS cumulative_share,
    CASE WHEN running - volume < total * 0.8 THEN 'A' WHEN running - volume < total * 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS place, sum(volume) OVER ranking AS running,
        sum(volume) OVER (PARTITION BY year) AS total
    FROM (
        SELECT year, customer_id, sum(amount) AS volume FROM dated WHERE customer_id IS NOT NULL
        GROUP BY ALL HAVING volume > 0)
    WINDOW ranking AS (PARTITION BY year ORDER BY volume DESC, customer_id))
"""

CUSTOMER_YEARLY_MOVEMENT = f"""{COMMON_CTES},
activity AS (
    SELECT customer_id, year, min(year) OVER (PARTITION BY customer_id) AS first_year
    FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id, year),
transitions AS (
    FROM activity
    FULL JOIN (SELECT customer_id, year + 1 AS year, true AS was_active FROM activity) USING (customer_id, year))
SELECT year, count(first_year) AS active, count(*) FILTER (first_year = year) AS new_customers,
    count(first_year) FILTER (was_active) AS retained, active - new_customers - retained AS returned,
    count(was_active) FILTER (first_year IS NULL) AS lost
FROM (SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM activity)
LEFT JOIN transitions USING (year) GROUP BY year
"""

CUSTOMER_COHORT_RETENTION = f"""{COMMON_CTES},
cohorts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id)
SELECT cohort, date_diff('month', cohort, month)::INT AS age, count(DISTINCT customer_id) AS customers, cohort_size,
    customers / cohort_size AS retention, sum(amount)::DOUBLE AS amount
FROM dated JOIN (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM cohorts) USING (customer_id)
GROUP BY cohort, month, cohort_size
"""

CUSTOMER_ADDRESS_HISTORY = f"""{COMMON_CTES},
moves AS (
    FROM (
        SELECT customer_id, sale_date, min(zip_code) AS zip_code FROM dated
        WHERE customer_id IS NOT NULL AND length(zip_code) = 8 GROUP BY ALL)
    QUALIFY zip_code IS DISTINCT FROM lag(zip_code) OVER (PARTITION BY customer_id ORDER BY sale_date))
SELECT customer_id, (row_number() OVER timeline)::INT AS version, zip_code, city, state, sale_date AS valid_from,
    lead(sale_date) OVER timeline AS valid_to
FROM moves LEFT JOIN lookups USING (zip_code) WINDOW timeline AS (PARTITION BY customer_id ORDER BY sale_date)
"""

CUSTOMER_ADDRESS_GROUPS = f"""{COMMON_CTES},
residents AS (
    SELECT DISTINCT customer_id, zip_code FROM sales
    WHERE customer_id IS NOT NULL AND length(zip_code) = 8 AND zip_code <> '00000000'),
reach AS (
    SELECT DISTINCT customer_id, customer_id AS reached FROM sales WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.customer_id, there.customer_id
    FROM reach JOIN residents AS here ON here.customer_id = reached JOIN residents AS there USING (zip_code))
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""
