"""Shared DuckDB CTEs and SQL helpers for the warehouse, over views named after the input tables.

The other ``_sql`` modules build on these. The SQL favors readability over performance and shares no logic with
the Spark code, so the two implementations cross-check each other. Rounding uses integer arithmetic.
"""

from __future__ import annotations

SALES_COLUMNS = """customer_id, zip_raw, date_raw, material_id, material_type, material_packaging, b2b_status,
    brand_id, brand_desc, amount"""
DIMENSION_COLUMNS = "customer_id, zip_code, brand_id, brand_desc, material_id, b2b_status, material_packaging, material_type"


def rounded_division_sql(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties away from zero."""
    dividend = f"({numerator})"
    divisor = f"nullif({denominator}, 0)"
    return f"(sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))))"


def rounded_mean_sql(metric: str, months: int) -> str:
    """Return SQL for the rounded trailing mean of a monthly metric.

    The metric is truncated after 14 extra digits; adding 6 to the sum's magnitude compensates for the truncation.
    """
    filtered_metric = f"({metric}) FILTER (age < {months})"
    return rounded_division_sql(
        f"sum{filtered_metric} + 6 * sign(sum{filtered_metric})",
        f"count{filtered_metric} * 100000000000000",
    )


def validate_goals_sql(source_table: str, partition_prefix: str = "") -> str:
    """Return SQL that parses and validates goal lines, adding ``exact_goal``, ``year`` and ``verdict``."""
    return rf"""
    SELECT *, CASE
        WHEN brand_desc IS NULL THEN 'no_brand'
        WHEN year IS NULL THEN 'bad_year'
        WHEN exact_goal IS NULL THEN 'bad_goal'
        WHEN count(exact_goal) OVER (PARTITION BY {partition_prefix} brand_desc, year) > 1 THEN 'duplicate'
        ELSE 'usable' END AS verdict
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(trim(goal_raw, ' '), '[+-]?\d{{1,15}}(\.\d+)?')
                THEN TRY_CAST(goal_raw AS DECIMAL(24, 8)) END AS exact_goal,
            CASE WHEN regexp_full_match(trim(year_raw, ' '), '[+-]?\d+') THEN TRY_CAST(year_raw AS INT) END AS year
        FROM {source_table})"""


def split(volumes: str, goals: str) -> str:
    """Return SQL that allocates goals to matching ``volumes``, adding ``brand_volume``, ``share`` and ``part_cents``."""
    return f"""
    SELECT *, millionths / 1e6 AS share,
        {rounded_division_sql("millionths * (exact_goal * 100000000)::HUGEINT", "1000000000000")} AS part_cents
    FROM (
        SELECT *, {rounded_division_sql("(volume * 100)::HUGEINT * 1000000", "(brand_volume * 100)::HUGEINT")} AS millionths
        FROM (
            SELECT *, sum(volume) OVER (PARTITION BY brand_desc, year) AS brand_volume
            FROM {volumes} JOIN {goals} USING (brand_desc, year)))"""


def keyed(source_table: str, columns: str, surrogate_key: str) -> str:
    """Return SQL that assigns zero-based surrogate keys to distinct dimension members, ordered by ``columns``."""
    order_by = ", ".join(f"{name} NULLS FIRST" for name in columns.split(", "))
    distinct_sql = f"SELECT DISTINCT {columns} FROM {source_table}"
    return f"SELECT *, row_number() OVER (ORDER BY {order_by}) - 1 AS {surrogate_key} FROM ({distinct_sql})"


COMMON_CTES = rf"""
WITH RECURSIVE
sales AS (
    SELECT *, year(sale_date)::INT AS year, date_trunc('month', sale_date)::DATE AS month,
        loaded_at >= TIMESTAMP '2025-06-01' AS in_delivery
    FROM (
        SELECT *,
            CASE
                WHEN regexp_full_match(date_raw, '0000-.*|.*/0000') THEN NULL
                WHEN regexp_full_match(date_raw, '\d{{4}}-\d\d-\d\d') THEN try_strptime(date_raw, '%Y-%m-%d')
                WHEN regexp_full_match(date_raw, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime(date_raw, '%d/%m/%Y')
            END::DATE AS sale_date,
            CASE WHEN regexp_full_match(trim(material_packaging, ' '), '[+-]?\d+')
                THEN TRY_CAST(material_packaging AS INT) END AS packaging,
            regexp_replace(zip_raw, '\D', '', 'g') AS zip_code
        FROM staged_sales)),
dated AS (FROM sales WHERE sale_date IS NOT NULL),
filled AS (
    SELECT * REPLACE (
        coalesce(brand_desc, 'N/A') AS brand_desc,
        coalesce(material_packaging, 'N/A') AS material_packaging,
        coalesce(material_type, 'N/A') AS material_type)
    FROM sales),
judged_goals AS ({validate_goals_sql("staged_goals")}),
goals AS (
    SELECT brand_desc, year, exact_goal, TRY_CAST(goal_raw AS DOUBLE) AS goal
    FROM judged_goals WHERE verdict = 'usable'),
goal_fields AS (
    SELECT upload_id, file_name, line_number,
        list_transform(
            regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1),
            lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM goal_files,
        unnest(regexp_split_to_array(ltrim(decode(file_bytes), chr(65279)), '\r?\n'))
            WITH ORDINALITY AS lines(line, line_number)
    WHERE trim(line, ' ') <> ''),
goal_lines AS (
    SELECT upload_id, line.file_name,
        line.fields[list_position(header.fields, 'Marca')] AS brand_desc,
        line.fields[list_position(header.fields, 'Meta')] AS goal_raw,
        line.fields[list_position(header.fields, 'Ano')] AS year_raw
    FROM goal_fields AS line JOIN goal_fields AS header USING (upload_id)
    WHERE header.line_number = 1 AND line.line_number > 1),
answers AS (
    SELECT zip_code, reply->>'localidade' AS city, reply->>'uf' AS state, true AS answered
    FROM (SELECT *, TRY_CAST(body AS JSON) AS reply FROM postal_replies)
    WHERE length(zip_code) = 8 AND http_status = 200 AND elapsed_ms <= 2000 AND json_type(reply) = 'OBJECT'),
lookups AS (
    SELECT zip_code, city, state, CASE
        WHEN length(zip_code) <> 8 THEN 'invalid'
        WHEN answered IS NULL THEN 'error'
        WHEN city IS NULL AND state IS NULL THEN 'not_found'
        ELSE 'ok' END AS status
    FROM (SELECT DISTINCT zip_code FROM sales WHERE zip_code IS NOT NULL) LEFT JOIN answers USING (zip_code)),
flat AS (
    SELECT sales.*, goal, city, state
    FROM sales LEFT JOIN goals USING (brand_desc, year) LEFT JOIN lookups USING (zip_code)),
calendar AS (
    SELECT unnest(generate_series(
        make_date(least(min(year), 2018), 1, 1), make_date(greatest(max(year), 2030), 12, 31), INTERVAL 1 DAY
    ))::DATE AS date
    FROM sales),
places AS (
    SELECT coalesce(zip_code, 'N/A') AS zip_code, coalesce(city, 'N/A') AS city, coalesce(state, 'N/A') AS state
    FROM flat),
dim_customer AS ({keyed("sales", "customer_id, zip_code", "sk_customer")}),
dim_address AS ({keyed("places", "zip_code, city, state", "sk_address")}),
dim_brand AS ({keyed("filled", "brand_id, brand_desc", "sk_brand")}),
dim_material AS ({keyed("filled", "material_id, b2b_status, material_packaging, material_type", "sk_material")}),
dim_goal AS (
    SELECT brand_desc, goal, year, row_number() OVER (ORDER BY brand_desc, year) - 1 AS sk_goal
    FROM goals WHERE (brand_desc, year) <> ('N/A', -1)
    UNION ALL SELECT 'N/A', 0, -1, -1),
fact AS (
    SELECT sale_date AS date, {DIMENSION_COLUMNS}, year, if(goal IS NULL, -1, year) AS goal_year, coalesce(goal, 0) AS goal,
        coalesce(sk_goal, -1) AS sk_goal, sum(amount) AS amount,
        CASE WHEN bool_and(in_delivery) THEN 'inserted' WHEN bool_or(in_delivery) THEN 'updated' ELSE 'kept' END
            AS action
    FROM filled LEFT JOIN dim_goal USING (brand_desc, year) WHERE sale_date IS NOT NULL GROUP BY ALL),
member_volumes AS (
    SELECT customer_id, zip_code, brand_id, brand_desc, year, sum(amount) AS volume FROM fact GROUP BY ALL),
allocation AS ({split("member_volumes", "goals")}),
volumes AS (
    SELECT brand_desc, year, customer_id, sum(amount) AS volume FROM dated
    WHERE customer_id IS NOT NULL AND brand_desc IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
months AS (
    SELECT customer_id, month, count(amount) AS priced, (sum(amount) * 100)::HUGEINT AS cents,
        (coalesce(sum(amount) FILTER (b2b_status), 0) * 100)::HUGEINT AS b2b_cents
    FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL),
trailing_by_month AS (
    SELECT customer_id, month,
        {rounded_mean_sql("mean", 3)} / 1e2 AS avg_amount_3m, {rounded_mean_sql("mean", 6)} / 1e2 AS avg_amount_6m,
        {rounded_mean_sql("share", 3)} / 1e4 AS b2b_share_3m, {rounded_mean_sql("share", 6)} / 1e4 AS b2b_share_6m
    FROM (
        SELECT customer_id, now.month, date_diff('month', past.month, now.month) AS age,
            past.cents * 100000000000000 // past.priced AS mean,
            if(past.cents > 0, past.b2b_cents * 1000000000000000000 // past.cents, 0) AS share
        FROM months AS now JOIN months AS past USING (customer_id)
        WHERE past.month <= now.month)
    GROUP BY customer_id, month),
last_purchases AS (
    SELECT customer_id, max(sale_date) AS last_purchase, max(month) AS month,
        CASE WHEN bool_and(in_delivery) THEN 'inserted' WHEN bool_or(in_delivery) THEN 'updated' ELSE 'kept' END
            AS action
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
customer_trailing AS (
    SELECT customer_id, last_purchase, avg_amount_3m, avg_amount_6m, b2b_share_3m, b2b_share_6m, action
    FROM last_purchases LEFT JOIN trailing_by_month USING (customer_id, month))
"""
