"""Reference SQL for the trade jobs, in DuckDB's dialect.

Each constant states in plain SQL what one trade job returns, over views named after
the input tables. Tests run them in DuckDB and compare with the Spark jobs.
"""

_CLEANED = """
cleaned AS (
  SELECT * REPLACE (coalesce(quantity, 0) AS quantity) FROM trade_records
  WHERE period BETWEEN DATE '2019-10-01' AND DATE '2024-09-30'
    AND state IS NOT NULL AND value IS NOT NULL
    AND animal_type IS NOT NULL AND flow_type IS NOT NULL
    AND value >= 0 AND coalesce(quantity, 0) >= 0
)"""

_LABELLED = _CLEANED + """,
labelled AS (
  SELECT c.*, l.label FROM cleaned c JOIN commodity_lookup l
    ON c.commodity = l.commodity WHERE l.label IS NOT NULL
)"""

_SERIES = _LABELLED + """,
series AS (
  SELECT strftime(period, '%Y-%m') AS year_month, period, state, animal_type, flow_type, label,
         CAST(sum(value) AS BIGINT) AS total_value, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(count(*) AS BIGINT) AS num_transactions
  FROM labelled GROUP BY period, state, animal_type, flow_type, label
)"""

DATE_RANGE_FILTER = """
SELECT * FROM trade_records WHERE period BETWEEN DATE '2019-10-01' AND DATE '2024-09-30'
"""

DATE_RANGE_REJECTS = """
SELECT * FROM trade_records WHERE period < DATE '2019-10-01' OR period > DATE '2024-09-30'
"""

REQUIRE_FIELDS = """
SELECT * FROM trade_records WHERE period IS NOT NULL AND state IS NOT NULL
  AND value IS NOT NULL AND animal_type IS NOT NULL AND flow_type IS NOT NULL
"""

FILL_DEFAULTS = """
SELECT * REPLACE (coalesce(quantity, 0) AS quantity) FROM trade_records
"""

NON_NEGATIVE_FILTER = """
SELECT * REPLACE (coalesce(quantity, 0) AS quantity) FROM trade_records
WHERE value >= 0 AND coalesce(quantity, 0) >= 0
"""

LOOKUP_LABEL = """
SELECT t.*, l.label FROM trade_records t LEFT JOIN commodity_lookup l ON t.commodity = l.commodity
"""

DROP_UNLABELLED = """
SELECT t.*, l.label FROM trade_records t JOIN commodity_lookup l ON t.commodity = l.commodity
WHERE l.label IS NOT NULL
"""

TIME_FEATURES = """
SELECT *, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
       strftime(period, '%Y-%m') AS year_month
FROM trade_records
"""

UNIT_PRICE = """
SELECT *, CASE WHEN value IS NULL THEN NULL
               WHEN coalesce(quantity, 0) > 0 THEN CAST(value AS DOUBLE) / quantity
               ELSE 0.0 END AS unit_price
FROM trade_records
"""

UNMAPPED_KEYS = "WITH" + _CLEANED + """
SELECT DISTINCT commodity FROM cleaned c
WHERE NOT EXISTS (SELECT 1 FROM commodity_lookup l WHERE l.commodity = c.commodity)
"""

EXCLUDED_KEYS = "WITH" + _CLEANED + """
SELECT DISTINCT c.commodity FROM cleaned c JOIN commodity_lookup l
  ON c.commodity = l.commodity WHERE l.label IS NULL
"""

MAPPING_SUMMARY = "WITH" + _CLEANED + """,
marked AS (
  SELECT c.*, l.label, l.commodity IS NOT NULL AS hit
  FROM cleaned c LEFT JOIN commodity_lookup l ON c.commodity = l.commodity
)
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(label) AS BIGINT) AS retained,
       CAST(count(*) - count(label) AS BIGINT) AS dropped,
       CAST(count(*) FILTER (WHERE hit AND label IS NULL) AS BIGINT) AS excluded,
       CAST(count(*) FILTER (WHERE NOT hit) AS BIGINT) AS unmapped
FROM marked
"""

COUNTS_BY_LABEL = "WITH" + _LABELLED + """
SELECT label, CAST(count(*) AS BIGINT) AS row_count FROM labelled GROUP BY label
"""

DISTINCT_LABELS = "WITH" + _LABELLED + """
SELECT DISTINCT label FROM labelled
"""

DATE_AUDIT = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE period IS NULL) AS BIGINT) AS null_period
FROM trade_records
"""

DATE_RANGE_SUMMARY = """
WITH s AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE period BETWEEN DATE '2019-10-01' AND DATE '2024-09-30') AS kept,
         count(*) FILTER (WHERE period < DATE '2019-10-01' OR period > DATE '2024-09-30') AS out_of_range,
         count(*) FILTER (WHERE period IS NULL) AS null_period,
         min(period) FILTER (WHERE period BETWEEN DATE '2019-10-01' AND DATE '2024-09-30') AS earliest_kept,
         max(period) FILTER (WHERE period BETWEEN DATE '2019-10-01' AND DATE '2024-09-30') AS latest_kept
  FROM trade_records
)
SELECT CAST(total_rows AS BIGINT) AS total_rows, CAST(kept AS BIGINT) AS kept,
       CAST(out_of_range AS BIGINT) AS out_of_range, CAST(null_period AS BIGINT) AS null_period,
       CAST(total_rows - kept AS BIGINT) AS removed, earliest_kept, latest_kept
FROM s
"""

NULL_PROFILE = """
WITH r AS (SELECT * FROM trade_records WHERE period BETWEEN DATE '2019-10-01' AND DATE '2024-09-30')
SELECT 'period' AS column_name, CAST(count(*) - count(period) AS BIGINT) AS null_count FROM r
UNION ALL SELECT 'state', CAST(count(*) - count(state) AS BIGINT) FROM r
UNION ALL SELECT 'value', CAST(count(*) - count(value) AS BIGINT) FROM r
UNION ALL SELECT 'quantity', CAST(count(*) - count(quantity) AS BIGINT) FROM r
UNION ALL SELECT 'animal_type', CAST(count(*) - count(animal_type) AS BIGINT) FROM r
UNION ALL SELECT 'flow_type', CAST(count(*) - count(flow_type) AS BIGINT) FROM r
"""

COUNTS_BY_YEAR = "WITH" + _CLEANED + """
SELECT CAST(year(period) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS row_count
FROM cleaned GROUP BY 1
"""

SORTED_REPORT = COUNTS_BY_YEAR + " ORDER BY year"

TRADE_STAGE_COUNTS = """
WITH m AS (
  SELECT t.*, l.label, l.commodity IS NOT NULL AS hit,
         t.period BETWEEN DATE '2019-10-01' AND DATE '2024-09-30' AS inside
  FROM trade_records t LEFT JOIN commodity_lookup l ON t.commodity = l.commodity
), c AS (
  SELECT *, coalesce(inside, false) AND state IS NOT NULL AND value IS NOT NULL
         AND animal_type IS NOT NULL AND flow_type IS NOT NULL AND value >= 0
         AND coalesce(quantity, 0) >= 0 AS cleaned
  FROM m
)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE period IS NULL) AS BIGINT) AS null_period,
       CAST(count(*) FILTER (WHERE period IS NOT NULL AND NOT inside) AS BIGINT) AS out_of_range,
       CAST(count(*) FILTER (WHERE inside) AS BIGINT) AS in_range,
       CAST(count(*) FILTER (WHERE cleaned) AS BIGINT) AS cleaned,
       CAST(count(*) FILTER (WHERE cleaned AND label IS NOT NULL) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE cleaned AND hit AND label IS NULL) AS BIGINT) AS excluded,
       CAST(count(*) FILTER (WHERE cleaned AND NOT hit) AS BIGINT) AS unmapped,
       CAST((SELECT count(*) FROM (SELECT DISTINCT period, state, animal_type, flow_type, label
              FROM c WHERE cleaned AND label IS NOT NULL)) AS BIGINT) AS series_rows
FROM c
"""

DUPLICATE_ROWS_REPORT = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM trade_records GROUP BY ALL HAVING count(*) >= 2
"""

MONTHLY_SERIES = "WITH" + _SERIES + """
SELECT * FROM series
"""

TRADE_SERIES = "WITH" + _SERIES + """
SELECT *, CASE WHEN total_quantity > 0 THEN CAST(total_value AS DOUBLE) / total_quantity ELSE 0.0 END
         AS avg_unit_price,
       concat_ws('_', state, animal_type, flow_type, label) AS series_id
FROM series
"""

SERIES_ID = "WITH" + _LABELLED + """
SELECT DISTINCT state, animal_type, flow_type, label,
       concat_ws('_', state, animal_type, flow_type, label) AS series_id
FROM labelled
"""

SERIES_CARDINALITY = "WITH" + _SERIES + """
SELECT CAST(count(*) AS BIGINT) AS series_rows,
       CAST(count(DISTINCT concat_ws('_', state, animal_type, flow_type, label)) AS BIGINT) AS distinct_series
FROM series
"""

SERIES_TOTALS = "WITH" + _LABELLED + """
SELECT concat_ws('_', state, animal_type, flow_type, label) AS series_id,
       CAST(sum(value) AS BIGINT) AS total_value
FROM labelled GROUP BY 1
"""

SERIES_COVERAGE = "WITH" + _SERIES + """
SELECT concat_ws('_', state, animal_type, flow_type, label) AS series_id,
       CAST(count(*) AS BIGINT) AS num_months
FROM series GROUP BY 1
"""

COVERAGE_SUMMARY = "WITH" + _SERIES + """,
cov AS (SELECT concat_ws('_', state, animal_type, flow_type, label) AS sid, count(*) AS n
        FROM series GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS total_series, CAST(avg(n) AS DOUBLE) AS avg_months,
       CAST(count(*) FILTER (WHERE n = 60) AS BIGINT) AS complete_series,
       CAST(count(*) FILTER (WHERE n <> 60) AS BIGINT) AS partial_series
FROM cov
"""

TOP_SERIES = "WITH" + _LABELLED + """,
tot AS (SELECT concat_ws('_', state, animal_type, flow_type, label) AS series_id,
               CAST(sum(value) AS BIGINT) AS total_value FROM labelled GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, series_id) AS INTEGER) AS series_rank,
       series_id, total_value
FROM tot ORDER BY total_value DESC, series_id LIMIT 10
"""

EARLIEST_ROWS = TRADE_SERIES + " ORDER BY period, series_id LIMIT 10"

SERIES_MISSING_MONTHS = "WITH" + _LABELLED + """,
present AS (SELECT DISTINCT state, animal_type, flow_type, label, date_trunc('month', period) AS m
            FROM labelled),
keys AS (SELECT DISTINCT state, animal_type, flow_type, label FROM labelled),
months AS (SELECT CAST(unnest(generate_series(DATE '2019-10-01', DATE '2024-09-01', INTERVAL 1 MONTH)) AS DATE) AS month),
grid AS (SELECT * FROM keys, months)
SELECT concat_ws('_', g.state, g.animal_type, g.flow_type, g.label) AS series_id,
       g.state, g.animal_type, g.flow_type, g.label, g.month
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.state = g.state AND p.animal_type = g.animal_type
                  AND p.flow_type = g.flow_type AND p.label = g.label AND p.m = g.month)
"""

# Exact counts that the sketch estimates must come close to.
DISTINCT_SERIES_EXACT = "WITH" + _LABELLED + """
SELECT CAST(count(DISTINCT concat_ws('_', state, animal_type, flow_type, label)) AS BIGINT)
       AS approx_distinct_series
FROM labelled
"""

DISTINCT_COMMODITIES_EXACT = """
SELECT animal_type, flow_type, CAST(count(DISTINCT commodity) AS BIGINT) AS approx_commodities
FROM trade_records GROUP BY 1, 2
"""

_LOOSE = """lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace({c},
  '[\\x{{200B}}\\x{{200C}}\\x{{200D}}\\x{{FEFF}}]', '', 'g'),
  '[\\x{{00A0}}\\x{{202F}}\\x{{2000}}-\\x{{200A}}]', ' ', 'g'),
  '[\\x{{2010}}\\x{{2011}}\\x{{2012}}\\x{{2013}}\\x{{2014}}\\x{{2212}}]', '-', 'g'),
  '\\s+', ' ', 'g')))"""

COMMODITY_NEAR_MATCHES = "WITH" + _CLEANED + """,
unmapped AS (
  SELECT commodity, CAST(count(*) AS BIGINT) AS row_count FROM cleaned c
  WHERE commodity IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM commodity_lookup l WHERE l.commodity = c.commodity)
  GROUP BY commodity
)
SELECT u.commodity, u.row_count, l.commodity AS lookup_key, l.label
FROM unmapped u JOIN commodity_lookup l
  ON """ + _LOOSE.format(c="u.commodity") + " = " + _LOOSE.format(c="l.commodity") + "\n"

STATE_NAME_VARIANTS = """
WITH counts AS (
  SELECT state, count(*) AS row_count, """ + _LOOSE.format(c="state") + """ AS loose
  FROM trade_records WHERE state IS NOT NULL GROUP BY state
), best AS (
  SELECT loose, arg_min(state, (-row_count, state)) AS canonical_state FROM counts GROUP BY loose
)
SELECT c.state, b.canonical_state, CAST(c.row_count AS BIGINT) AS row_count
FROM counts c JOIN best b USING (loose) WHERE c.state <> b.canonical_state
"""

SERIES_REVISION_IMPACT = "WITH" + _LABELLED + """,
marked AS (
  SELECT *, loaded_at > CAST(last_day(period) + INTERVAL 120 DAY AS TIMESTAMP) AS late FROM labelled
),
agg AS (
  SELECT period, state, animal_type, flow_type, label,
         CAST(sum(value) AS BIGINT) AS total_value,
         CAST(sum(CASE WHEN late THEN value ELSE 0 END) AS BIGINT) AS revised_value,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(CASE WHEN late THEN quantity ELSE 0 END) AS BIGINT) AS revised_quantity,
         CAST(count(*) FILTER (WHERE late) AS BIGINT) AS revised_rows
  FROM marked GROUP BY period, state, animal_type, flow_type, label
)
SELECT concat_ws('_', state, animal_type, flow_type, label) AS series_id, period, state, animal_type,
       flow_type, label, total_value, revised_value, total_quantity, revised_quantity, revised_rows,
       CASE WHEN total_value > 0 THEN CAST(revised_value AS DOUBLE) / total_value ELSE 0.0 END AS revised_share
FROM agg WHERE revised_rows > 0
"""
