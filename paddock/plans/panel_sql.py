"""Reference SQL for the jobs that compare trading series over time, in DuckDB's dialect."""

from paddock.plans.trade_sql import _LABELLED

_CELLS = "WITH" + _LABELLED + """,
cells AS (
  SELECT state, animal_type, flow_type, label, CAST(date_trunc('month', period) AS DATE) AS month,
         sum(value) AS v, sum(quantity) AS q, count(*) AS n
  FROM labelled GROUP BY ALL
)"""

SERIES_PANEL = _CELLS + """,
panel AS (
  SELECT s.*, m.month, coalesce(v, 0) AS v, coalesce(q, 0) AS q, coalesce(n, 0) AS n
  FROM (SELECT DISTINCT state, animal_type, flow_type, label FROM cells) s
  CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2019-10-01', DATE '2024-09-01', INTERVAL 1 MONTH)) AS DATE) AS month) m
  LEFT JOIN cells USING (state, animal_type, flow_type, label, month)
)
SELECT state, animal_type, flow_type, label, month, CAST(v AS BIGINT), CAST(q AS BIGINT), CAST(n AS BIGINT),
       CAST(CASE WHEN month >= DATE '2020-09-01' THEN sum(v) OVER (w ROWS 11 PRECEDING) END AS BIGINT),
       CAST(v - lag(v, 12) OVER w AS BIGINT)
FROM panel WINDOW w AS (PARTITION BY state, animal_type, flow_type, label ORDER BY month)
"""

TRADE_YEAR_BALANCE = "WITH" + _LABELLED + """,
years AS (
  SELECT state, animal_type, CAST(year(period + INTERVAL 3 MONTH) AS INTEGER) AS trade_year,
         coalesce(sum(value) FILTER (flow_type = 'Export'), 0) AS e, coalesce(sum(value) FILTER (flow_type = 'Import'), 0) AS i
  FROM labelled GROUP BY ALL
)
SELECT y.state, y.animal_type, y.trade_year, CAST(y.e AS BIGINT), CAST(y.i AS BIGINT), CAST(y.e - y.i AS BIGINT),
       CAST(CASE WHEN y.trade_year > 2020 THEN y.e - y.i - coalesce(b.e - b.i, 0) END AS BIGINT),
       y.e / nullif(sum(y.e) OVER (PARTITION BY y.animal_type, y.trade_year), 0)
FROM years y LEFT JOIN years b ON b.state = y.state AND b.animal_type = y.animal_type AND b.trade_year = y.trade_year - 1
"""

SERIES_HISTORY = "WITH" + _LABELLED + """,
months AS (SELECT * REPLACE (CAST(date_trunc('month', period) AS DATE) AS period) FROM labelled),
loads AS (SELECT DISTINCT state, animal_type, flow_type, label, period, loaded_at FROM months),
states AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY state, animal_type, flow_type, label, period ORDER BY loaded_at) AS until FROM loads
)
SELECT s.state, s.animal_type, s.flow_type, s.label, s.period, s.loaded_at, s.until,
       CAST(sum(m.value) AS BIGINT), CAST(sum(m.quantity) AS BIGINT), count(*)
FROM states s JOIN months m USING (state, animal_type, flow_type, label, period)
WHERE m.loaded_at <= s.loaded_at GROUP BY ALL
"""

TRADE_PRICE_INDEX = "WITH" + _LABELLED + """,
priced AS (SELECT *, date_trunc('month', period) AS month FROM labelled WHERE value > 0 AND quantity > 0),
base AS (
  SELECT animal_type, flow_type, label, sum(quantity) AS q0, sum(value) / sum(quantity) AS p0
  FROM priced WHERE period < DATE '2020-10-01' GROUP BY ALL
),
now AS (SELECT animal_type, flow_type, label, month, sum(quantity) AS q1, sum(value) / sum(quantity) AS p1 FROM priced GROUP BY ALL)
SELECT animal_type, flow_type, CAST(month AS DATE), count(q0),
       100 * sqrt(sum(p1 * q0) / sum(p0 * q0) * (sum(p1 * q1) FILTER (p0 IS NOT NULL) / sum(p0 * q1)))
FROM now LEFT JOIN base USING (animal_type, flow_type, label) GROUP BY animal_type, flow_type, month
"""

TRADE_PRICE_OUTLIERS = "WITH" + _LABELLED + """,
priced AS (SELECT *, ln(value / quantity) AS x FROM labelled WHERE value > 0 AND quantity > 0),
middle AS (SELECT *, median(x) OVER (PARTITION BY animal_type, flow_type, label) AS m FROM priced),
spread AS (SELECT *, median(abs(x - m)) OVER (PARTITION BY animal_type, flow_type, label) AS s FROM middle)
SELECT source_file, period, commodity, state, value, quantity, animal_type, flow_type, loaded_at, label, 0.6745 * (x - m) / s
FROM spread WHERE s > 0 AND abs(0.6745 * (x - m) / s) > 3.5
"""
