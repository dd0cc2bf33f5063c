"""DuckDB reference SQL for the data quality checks."""

from tallymart.queries.inputs_sql import SALES_COLUMNS, COMMON_CTES
from tallymart.schemas import SALES_SCHEMA

_NATURAL_KEYS = {
    "customer": "customer_id, zip_code",
    "brand": "brand_id, brand_desc",
    "material": "material_id, b2b_status, material_packaging, material_type",
}

PARSE_MIXED_DATES = rf"""{COMMON_CTES}
SELECT date_raw, CASE
        WHEN date_raw IS NULL THEN 'missing'
        WHEN regexp_full_match(date_raw, '\d\d\d\d-\d\d-\d\d') THEN 'iso'
        WHEN regexp_full_match(date_raw, '\d\d?/\d\d?/\d\d\d\d') THEN 'day_first'
        ELSE 'other' END AS shape,
    sale_date, count(*) AS sale_count
FROM sales GROUP BY ALL
"""

SALES_QUARANTINE = f"""{COMMON_CTES}
SELECT {SALES_COLUMNS}, loaded_at, concat_ws(',',
    if(customer_id IS NULL, 'customer', NULL), if(length(zip_code) = 8, NULL, 'zip'),
    if(sale_date IS NULL, 'date', NULL), if(material_id IS NULL, 'material', NULL),
    if(packaging IS NULL, 'packaging', NULL), if(b2b_status IS NULL, 'b2b', NULL),
    if(brand_id IS NULL OR brand_desc IS NULL, 'brand', NULL), if(amount IS NULL, 'amount', NULL)) AS reasons
FROM sales WHERE reasons <> ''
"""

GOAL_VALIDATION = f"""{COMMON_CTES}
SELECT brand_desc, goal_raw, year_raw, if(exact_goal IS NULL, NULL, TRY_CAST(goal_raw AS DOUBLE)) AS goal, year, verdict
FROM judged_goals
"""

SALES_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count,
        (SELECT coalesce(max(copies), 0) FROM (SELECT count({name}) AS copies FROM staged_sales GROUP BY {name}))
            AS top_count,
        {f"max(length({name}))" if data_type == "string" else "NULL"}::INT AS max_length
    FROM staged_sales""" for name, data_type in SALES_SCHEMA.items())

REPEATED_SALES = f"""
SELECT {SALES_COLUMNS}, count(*) AS copies, count(DISTINCT loaded_at) AS deliveries,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, (sum(amount) - amount)::DOUBLE AS excess_amount
FROM staged_sales GROUP BY {SALES_COLUMNS} HAVING count(*) > 1
"""

DIMENSION_ID_CONFLICTS = COMMON_CTES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, {name}_id AS id, count(DISTINCT ({columns})) AS members, count(*) AS sale_count,
        sum(amount)::DOUBLE AS amount, (sum(amount) * (members - 1))::DOUBLE AS overstated
    FROM filled WHERE {name}_id IS NOT NULL GROUP BY {name}_id HAVING members > 1"""
    for name, columns in _NATURAL_KEYS.items()
)

UNKNOWN_MEMBER_CHECK = COMMON_CTES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimension, count(*) AS sale_count, count(*) FILTER (orphan) AS orphan_sales,
        count(DISTINCT row({columns})) FILTER (orphan) AS new_members,
        coalesce(sum(amount) FILTER (orphan), 0)::DOUBLE AS orphan_amount
    FROM (SELECT *, bool_and(in_delivery) OVER (PARTITION BY {columns}) AS orphan FROM filled) WHERE in_delivery"""
    for name, columns in {**_NATURAL_KEYS, "address": "zip_code"}.items()
)

GOAL_NAME_NEAR_MISSES = f"""{COMMON_CTES}
SELECT missed.brand_desc, missed.year, goals.brand_desc AS goal_brand, count(*) AS sale_count,
    sum(amount)::DOUBLE AS amount
FROM (FROM dated ANTI JOIN goals USING (brand_desc, year)) AS missed
JOIN goals ON goals.year = missed.year
    AND nfc_normalize(lower(trim(goals.brand_desc, ' '))) = nfc_normalize(lower(trim(missed.brand_desc, ' ')))
GROUP BY ALL
"""

LATE_SALES_REPORT = f"""{COMMON_CTES}
SELECT load_month, count(*) AS sale_count, count(*) FILTER (lag > 7) AS late_count,
    count(*) FILTER (lag < 0) AS future_count, coalesce(sum(amount) FILTER (lag > 7), 0)::DOUBLE AS late_amount,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100]::INT AS p99_lag, count(DISTINCT month) AS months_touched
FROM (SELECT *, date_trunc('month', loaded_at)::DATE AS load_month, loaded_at::DATE - sale_date AS lag FROM dated)
GROUP BY load_month
"""

DATE_REPAIR_SUGGESTIONS = rf"""{COMMON_CTES},
readings AS (
    SELECT date_raw, amount, regexp_replace(date_raw, '^\s+|\s+$', '', 'g') AS text, list_filter([
        {{rule: 'outer_space', day: if(regexp_full_match(text, '\d{{4}}-\d\d-\d\d|\d\d?/\d\d?/\d{{4}}'),
            try_strptime(text, ['%Y-%m-%d', '%d/%m/%Y']), NULL)}},
        {{rule: 'time_suffix', day: if(regexp_full_match(text, '\d{{4}}-\d\d-\d\d[ T][\d:]+'),
            try_strptime(text[:10], '%Y-%m-%d'), NULL)}},
        {{rule: 'unpadded', day: if(regexp_full_match(text, '\d{{4}}-\d\d?-\d\d?'),
            try_strptime(text, '%Y-%m-%d'), NULL)}},
        {{rule: 'short_year', day: if(regexp_full_match(text, '\d\d?/\d\d?/\d\d'),
            try_strptime(text[:-3] || '20' || text[-2:], '%d/%m/%Y'), NULL)}},
        {{rule: 'month_first', day: if(regexp_full_match(text, '\d\d?/\d\d?/\d{{4}}'),
            try_strptime(text, '%m/%d/%Y'), NULL)}},
        {{rule: 'serial_number', day: if(regexp_full_match(text, '\d{{5}}'),
            DATE '1899-12-30' + TRY_CAST(text AS INT), NULL)}}
    ], lambda reading: year(reading.day) > 0)[1] AS best
    FROM sales WHERE date_raw IS NOT NULL AND sale_date IS NULL)
SELECT date_raw, best.rule AS rule, best.day::DATE AS suggested_date, count(*) AS sale_count,
    sum(amount)::DOUBLE AS amount
FROM readings GROUP BY ALL
"""

POSTAL_CODE_SUGGESTIONS = f"""{COMMON_CTES},
known AS (
    SELECT customer_id, sale_date AS last_used, min(zip_code) AS suggested_code FROM dated
    WHERE length(zip_code) = 8 GROUP BY ALL)
SELECT lacking.*, suggested_code, last_used
FROM (
    SELECT customer_id, sale_date, count(*) AS sale_count, sum(amount)::DOUBLE AS amount FROM dated
    WHERE customer_id IS NOT NULL AND length(zip_code) IS DISTINCT FROM 8 GROUP BY ALL) AS lacking
ASOF LEFT JOIN known ON known.customer_id = lacking.customer_id AND last_used <= sale_date
"""


def _mode_by_key_sql(value: str, key: str) -> str:
    return f"""(
    SELECT id, first(value ORDER BY times DESC, value) AS usual
    FROM (SELECT {key} AS id, {value} AS value, count(*) AS times FROM sales GROUP BY 1, 2)
    WHERE value::VARCHAR NOT IN ('', 'N/A') GROUP BY id)"""


SALES_REPAIR = f"""{COMMON_CTES},
repaired AS (
    SELECT sales.*, coalesce(sale_date, suggested_date) AS new_date, coalesce(brand_id, brands.usual) AS new_brand_id,
        coalesce(spellings.usual, brand_desc) AS new_brand_desc,
        coalesce(nullif(nullif(material_type, ''), 'N/A'), kinds.usual, material_type) AS new_type,
        coalesce(packaging, sizes.usual) AS new_packaging
    FROM sales
    LEFT JOIN ({DATE_REPAIR_SUGGESTIONS}) AS dates ON dates.date_raw = sales.date_raw
    LEFT JOIN {_mode_by_key_sql("brand_id", "material_id")} AS brands ON brands.id = material_id
    LEFT JOIN {_mode_by_key_sql("material_type", "material_id")} AS kinds ON kinds.id = material_id
    LEFT JOIN {_mode_by_key_sql("packaging", "material_id")} AS sizes ON sizes.id = material_id
    LEFT JOIN {_mode_by_key_sql("brand_desc", "brand_id")} AS names ON names.id = coalesce(brand_id, brands.usual)
    LEFT JOIN {_mode_by_key_sql("brand_desc", "nfc_normalize(lower(trim(brand_desc, ' ')))")} AS spellings
        ON spellings.id = nfc_normalize(lower(trim(coalesce(nullif(nullif(brand_desc, ''), 'N/A'), names.usual), ' '))))
SELECT customer_id, date_raw, material_id, amount, new_date AS sale_date, new_brand_id AS brand_id,
    new_brand_desc AS brand_desc, new_type AS material_type, new_packaging AS packaging,
    concat_ws(',',
        CASE WHEN new_date IS DISTINCT FROM repaired.sale_date THEN 'sale_date' END,
        CASE WHEN new_brand_id IS DISTINCT FROM repaired.brand_id THEN 'brand_id' END,
        CASE WHEN new_brand_desc IS DISTINCT FROM repaired.brand_desc THEN 'brand_desc' END,
        CASE WHEN new_type IS DISTINCT FROM repaired.material_type THEN 'material_type' END,
        CASE WHEN new_packaging IS DISTINCT FROM repaired.packaging THEN 'packaging' END) AS repairs
FROM repaired
"""
