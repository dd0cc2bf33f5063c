"""DuckDB reference SQL for the goal queries."""

from tallymart.queries.inputs_sql import COMMON_CTES, split

_BUYERS_CTE = (
    "buyers AS (FROM volumes JOIN goals USING (brand_desc, year) WHERE volume > 0)"
)

BRAND_GOAL_ATTAINMENT = f"""{COMMON_CTES}
SELECT brand_desc, year, coalesce(sum(amount), 0)::DOUBLE AS brand_volume, goal,
    if(goal > 0, brand_volume / goal, NULL) AS attainment,
    CASE WHEN goal IS NULL THEN 'no_goal' WHEN count(sale_date) = 0 THEN 'no_sales'
        WHEN coalesce(sum(amount), 0)::DECIMAL(28, 2) >= exact_goal THEN 'met' ELSE 'missed' END AS status
FROM dated FULL JOIN goals USING (brand_desc, year)
WHERE brand_desc IS NOT NULL GROUP BY brand_desc, year, goal, exact_goal
"""

CUSTOMER_GOAL_ATTAINMENT = f"""{COMMON_CTES}
SELECT *, if(customer_goal > 0, volume / customer_goal, NULL) AS attainment
FROM (
    SELECT brand_desc, year, customer_id, prior_volume::DOUBLE AS prior_volume,
        goal * prior_volume / sum(prior_volume) OVER (PARTITION BY brand_desc, year) AS customer_goal,
        coalesce(volume, 0)::DOUBLE AS volume
    FROM (SELECT brand_desc, year + 1 AS year, customer_id, volume AS prior_volume FROM volumes WHERE volume > 0)
    JOIN goals USING (brand_desc, year) LEFT JOIN volumes USING (brand_desc, year, customer_id))
"""

GOAL_PACING = f"""{COMMON_CTES},
goal_months AS (
    SELECT *, (year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0))::INT AS leap_day,
        unnest(range(1, 13))::INT AS number, unnest([31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334, 365]) AS days
    FROM goals)
SELECT brand_desc, year, number AS month,
    coalesce(sum(amount) FILTER (month(sale_date) = number), 0)::DOUBLE AS amount,
    coalesce(sum(amount) FILTER (month(sale_date) <= number), 0)::DOUBLE AS ytd_amount,
    max(goal * (days + if(number > 1, leap_day, 0)) / (365 + leap_day)) AS ytd_goal,
    if(ytd_goal > 0, ytd_amount / ytd_goal, NULL) AS pace
FROM goal_months LEFT JOIN dated USING (brand_desc, year) GROUP BY brand_desc, year, number
"""

ALLOCATION_RESIDUAL = f"""{COMMON_CTES}
SELECT brand_desc, year, goals.goal, count(part_cents) AS allocations, coalesce(sum(part_cents), 0) / 100 AS allocated,
    ((goals.exact_goal * 100000000)::HUGEINT - coalesce(sum(part_cents), 0) * 1000000) / 1e8 AS residual
FROM goals LEFT JOIN allocation USING (brand_desc, year) GROUP BY brand_desc, year, goals.goal, goals.exact_goal
"""

STATE_GOAL_ALLOCATION = f"""{COMMON_CTES},
state_volumes AS (
    SELECT brand_desc, year, coalesce(state, 'N/A') AS state, sum(amount) AS volume FROM flat GROUP BY ALL)
SELECT brand_desc, year, state, volume::DOUBLE AS state_volume, brand_volume::DOUBLE AS brand_volume, share, goal,
    part_cents / 100 AS state_goal
FROM ({split("state_volumes", "goals")})
"""

GOAL_ALLOCATION_TO_THE_CENT = f"""{COMMON_CTES}, {_BUYERS_CTE},
quotas AS (
    SELECT *, (round(exact_goal, 2) * 100)::HUGEINT AS goal_cents, goal_cents * (volume * 100)::HUGEINT AS product,
        (sum(volume) OVER (PARTITION BY brand_desc, year) * 100)::HUGEINT AS total
    FROM buyers WHERE goal >= 0)
SELECT brand_desc, year, customer_id, volume::DOUBLE AS volume,
    ((product // total + (
        row_number() OVER (PARTITION BY brand_desc, year ORDER BY product % total DESC, customer_id)
        <= goal_cents - sum(product // total) OVER (PARTITION BY brand_desc, year)
    )::INT)::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2) AS customer_goal
FROM quotas
"""

CAPPED_GOAL_ALLOCATION = f"""{COMMON_CTES}, {_BUYERS_CTE},
handed_on AS (
    SELECT brand_desc, year, customer_id, volume::DOUBLE AS volume, goal, 0::DOUBLE AS part, 0 AS pass
    FROM buyers WHERE goal > 0
    UNION ALL
    SELECT brand_desc, year, customer_id, volume, goal,
        if(part = 0.05, part, least(0.05,
            volume * (1 - 0.05 * count(*) FILTER (part = 0.05) OVER one_goal)
                / sum(volume) FILTER (part < 0.05) OVER one_goal)),
        pass + 1
    FROM handed_on WHERE pass < 21 WINDOW one_goal AS (PARTITION BY brand_desc, year))
SELECT brand_desc, year, customer_id, volume, part * goal AS customer_goal FROM handed_on WHERE pass = 21
"""

GOAL_BALANCING = f"""{COMMON_CTES}, {_BUYERS_CTE},
yearly_goals AS (
    SELECT year, sum(goal) AS yearly_goal FROM (SELECT DISTINCT brand_desc, year, goal FROM buyers WHERE goal > 0)
    GROUP BY year),
balanced AS (
    SELECT brand_desc, year, customer_id, volume::DOUBLE AS volume, goal,
        yearly_goal * sum(volume) OVER (PARTITION BY year, customer_id) / sum(volume) OVER (PARTITION BY year)
            AS target,
        volume::DOUBLE AS part, 0 AS sweep
    FROM buyers JOIN yearly_goals USING (year) WHERE goal > 0
    UNION ALL
    SELECT brand_desc, year, customer_id, volume, goal, target,
        scaled * goal / sum(scaled) OVER (PARTITION BY brand_desc, year), sweep + 1
    FROM (
        SELECT *, part * target / sum(part) OVER (PARTITION BY year, customer_id) AS scaled
        FROM balanced WHERE sweep < 10))
SELECT brand_desc, year, customer_id, volume, part AS customer_goal FROM balanced WHERE sweep = 10
"""

GOAL_YEAR_END_PROJECTION = f"""{COMMON_CTES},
season AS (
    SELECT sum(amount) FILTER (sale_date <= '2024-06-30') / sum(amount) AS gone FROM dated WHERE year = 2024
    HAVING sum(amount) > 0 AND gone > 0)
SELECT brand_desc, year, goal, coalesce(sum(amount) FILTER (sale_date <= '2025-06-30'), 0)::DOUBLE AS ytd_amount,
    ytd_amount / gone AS projected, if(goal > 0, projected / goal, NULL) AS projected_attainment,
    greatest(goal - ytd_amount, 0) / 184 AS needed_per_day
FROM goals LEFT JOIN dated USING (brand_desc, year) LEFT JOIN season ON true
WHERE year = 2025 GROUP BY brand_desc, year, goal, gone
"""
