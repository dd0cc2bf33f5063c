"""DuckDB reference SQL for the exact sales reports."""

from tallymart.queries.inputs_sql import COMMON_CTES

GEOGRAPHY_ROLLUP = f"""{COMMON_CTES}
SELECT year, CASE WHEN state IS NULL THEN 'total' WHEN city IS NULL THEN 'state' ELSE 'city' END AS level, state, city,
    count(*) AS sale_count, count(DISTINCT customer_id) AS customers, sum(amount)::DOUBLE AS amount
FROM (SELECT * REPLACE (coalesce(state, 'N/A') AS state, coalesce(city, 'N/A') AS city) FROM flat)
WHERE sale_date IS NOT NULL GROUP BY year, ROLLUP (state, city)
"""

MATERIAL_MIX_CUBE = f"""{COMMON_CTES}
SELECT grouping(year, material_type, packaging, b2b_status)::INT AS rolled_up, year, material_type, packaging,
    b2b_status, count(*) AS sale_count, sum(amount)::DOUBLE AS amount
FROM filled WHERE sale_date IS NOT NULL GROUP BY CUBE (year, material_type, packaging, b2b_status) HAVING count(*) > 0
"""

BRAND_MONTH_GROWTH = f"""{COMMON_CTES},
monthly AS (
    SELECT brand_id, month, sum(amount) AS amount, sum(sum(amount)) OVER (PARTITION BY month) AS market
    FROM dated WHERE brand_id IS NOT NULL AND amount IS NOT NULL GROUP BY brand_id, month)
SELECT now.brand_id, now.month, now.amount::DOUBLE AS amount,
    if(now.market > 0, now.amount / now.market, NULL) AS market_share,
    if(month_ago.amount > 0, (now.amount - month_ago.amount) / month_ago.amount, NULL) AS growth_month,
    if(year_ago.amount > 0, (now.amount - year_ago.amount) / year_ago.amount, NULL) AS growth_year
FROM monthly AS now
LEFT JOIN monthly AS month_ago ON month_ago.brand_id = now.brand_id AND month_ago.month = now.month - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago ON year_ago.brand_id = now.brand_id AND year_ago.month = now.month - INTERVAL 1 YEAR
"""

BRAND_DAILY_SERIES = f"""{COMMON_CTES},
days AS (
    SELECT brand_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM dated WHERE brand_id IS NOT NULL GROUP BY brand_id)
SELECT brand_id, sale_date AS date, (isodow(sale_date) > 5)::INT AS weekend, count(loaded_at) AS sale_count,
    coalesce(sum(amount), 0)::DOUBLE AS amount,
    avg(coalesce(sum(amount), 0)) OVER (PARTITION BY brand_id ORDER BY sale_date ROWS 27 PRECEDING) AS avg_28d
FROM days LEFT JOIN dated USING (brand_id, sale_date) GROUP BY brand_id, sale_date
"""

BRAND_AFFINITY = f"""{COMMON_CTES},
items AS (
    SELECT customer_id, sale_date, brand_id, count(*) OVER (PARTITION BY brand_id) AS baskets FROM dated
    WHERE customer_id IS NOT NULL AND brand_id IS NOT NULL AND amount > 0 GROUP BY customer_id, sale_date, brand_id)
SELECT a.brand_id AS brand_a, b.brand_id AS brand_b, count(*) AS baskets_both, a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT (customer_id, sale_date)) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b USING (customer_id, sale_date)
WHERE a.brand_id < b.brand_id GROUP BY a.brand_id, b.brand_id, a.baskets, b.baskets
"""

APPROX_HEAVY_BUYERS = """
SELECT customer_id, brand_id, count(*) AS sale_count, (sum(count(*)) OVER ())::BIGINT AS total_sales
FROM staged_sales WHERE customer_id IS NOT NULL AND brand_id IS NOT NULL
GROUP BY customer_id, brand_id QUALIFY sale_count * 1000 >= total_sales
"""

BRAND_REVENUE_BRIDGE = f"""{COMMON_CTES}
SELECT brand_desc, year, coalesce(sum(earlier), 0)::DOUBLE AS prior_volume,
    coalesce(sum(volume) FILTER (earlier IS NULL), 0)::DOUBLE AS gained,
    sum(greatest(volume - earlier, 0))::DOUBLE AS grown, sum(least(volume - earlier, 0))::DOUBLE AS shrunk,
    coalesce(-sum(earlier) FILTER (volume IS NULL), 0)::DOUBLE AS lost, coalesce(sum(volume), 0)::DOUBLE AS volume
FROM volumes
FULL JOIN (SELECT brand_desc, year + 1 AS year, customer_id, volume AS earlier FROM volumes)
    USING (brand_desc, year, customer_id)
WHERE year IN (SELECT year FROM volumes) GROUP BY brand_desc, year
"""

RETURN_MATCHING = f"""{COMMON_CTES},
returns AS (
    SELECT customer_id, material_id, sale_date AS return_date, -sum(amount)::DOUBLE AS returned
    FROM dated WHERE amount < 0 GROUP BY ALL)
SELECT customer_id, material_id, return_date, returned, max(sale_date) FILTER (amount > 0) AS purchase_date,
    (return_date - purchase_date)::INT AS days_kept, sum(amount) < 0 AS exceeds_purchases
FROM returns JOIN dated USING (customer_id, material_id)
WHERE sale_date <= return_date GROUP BY customer_id, material_id, return_date, returned
"""
