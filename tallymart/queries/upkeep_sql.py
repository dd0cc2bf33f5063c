"""DuckDB SQL for the expected results of incremental mart maintenance. Each state is computed as a full rebuild."""

from tallymart.queries.inputs_sql import COMMON_CTES
from tallymart.queries.loading_sql import RAW_GOALS_LOAD
from tallymart.queries.star_sql import DENORMALIZE_FACT, MART_BUILD


def _rebuild_totals_sql(run: int, sales_filter: str, goals_filter: str) -> str:
    totals_sql = f"""
    SELECT {run} AS run, * FROM ({MART_BUILD})
    UNION ALL SELECT {run}, 'denormalize_fact', count(*), sum(amount::DECIMAL(28, 2)) FILTER (state <> 'N/A')
    FROM ({DENORMALIZE_FACT})"""
    return totals_sql.replace(
        "FROM staged_sales", f"FROM staged_sales WHERE {sales_filter}"
    ).replace("FROM staged_goals", f"FROM staged_goals WHERE {goals_filter}")


_EARLY_GOALS_FILTER = "TRY_CAST(year_raw AS INT) <= 2024"

MART_DELIVERY_MERGE = " UNION ALL ".join(
    [
        _rebuild_totals_sql(1, "loaded_at < '2024-12-01'", _EARLY_GOALS_FILTER),
        _rebuild_totals_sql(2, "loaded_at < '2025-02-01'", _EARLY_GOALS_FILTER),
        _rebuild_totals_sql(3, "true", "true"),
    ]
)

_GOAL_MEMBERS_SQL = f"""{COMMON_CTES}
SELECT dim_goal.*, fact_rows, amount::DOUBLE AS amount, allocated::DOUBLE AS allocated
FROM dim_goal
LEFT JOIN (SELECT sk_goal, count(*) AS fact_rows, sum(amount) AS amount FROM fact GROUP BY ALL) USING (sk_goal)
LEFT JOIN (SELECT brand_desc, year, sum(part_cents) / 100 AS allocated FROM allocation GROUP BY ALL)
    USING (brand_desc, year)
"""

MART_GOAL_RELOAD = f"""
WITH earlier AS ({_GOAL_MEMBERS_SQL}), later AS ({_GOAL_MEMBERS_SQL.replace("staged_goals", f"({RAW_GOALS_LOAD})")})
SELECT brand_desc, year,
    CASE WHEN earlier.goal IS NULL THEN 'inserted' WHEN later.goal IS NULL THEN 'deleted'
        WHEN earlier.goal = later.goal THEN 'kept' ELSE 'updated' END AS action,
    earlier.goal AS goal_before, later.goal AS goal_after, earlier.sk_goal AS sk_before,
    CASE WHEN later.goal IS NOT NULL THEN coalesce(earlier.sk_goal, max(earlier.sk_goal) OVER ()
        + row_number() OVER (PARTITION BY earlier.sk_goal ORDER BY brand_desc, year)) END AS sk_after,
    coalesce(earlier.fact_rows, 0) AS rows_before, coalesce(later.fact_rows, 0) AS rows_after,
    later.amount, later.allocated
FROM earlier FULL JOIN later USING (brand_desc, year)
"""
