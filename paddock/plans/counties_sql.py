"""Reference SQL for the county inventory jobs, in DuckDB's dialect.

Each constant states in plain SQL what one county job returns, over views named after
the input tables. Tests run them in DuckDB and compare with the Spark jobs.
"""

_RECORDS = """
env AS (
  SELECT response_id,
         (CASE WHEN json_valid(body) THEN json_transform(body,
           '{"data": [{"source_desc": "VARCHAR", "agg_level_desc": "VARCHAR", "year": "VARCHAR",
             "commodity_desc": "VARCHAR", "short_desc": "VARCHAR", "domain_desc": "VARCHAR",
             "state_name": "VARCHAR", "state_ansi": "VARCHAR", "county_ansi": "VARCHAR",
             "Value": "VARCHAR", "load_time": "VARCHAR"}]}') END).data AS d
  FROM inventory_responses
),
records AS (
  SELECT response_id, CAST(generate_subscripts(d, 1) AS INTEGER) AS record_no, unnest(d) AS r FROM env
),
recs AS (
  SELECT response_id, record_no, r.source_desc, r.agg_level_desc, r.year, r.commodity_desc,
         r.short_desc, r.domain_desc, r.state_name, r.state_ansi, r.county_ansi,
         r.Value AS value_text, r.load_time,
         CASE WHEN regexp_full_match(regexp_replace(regexp_replace(r.Value, ',', '', 'g'), '^\\s+|\\s+$', '', 'g'),
                                     '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(regexp_replace(regexp_replace(r.Value, ',', '', 'g'), '^\\s+|\\s+$', '', 'g') AS DOUBLE)
         END AS value,
         lpad(r.state_ansi, CAST(greatest(length(r.state_ansi), 2) AS INTEGER), '0')
           || lpad(r.county_ansi, CAST(greatest(length(r.county_ansi), 3) AS INTEGER), '0') AS geoid
  FROM records
)"""

_CLEAN = _RECORDS + """,
clean AS (
  SELECT response_id, state_name, state_ansi, county_ansi, value, geoid FROM recs
  WHERE source_desc = 'CENSUS' AND agg_level_desc = 'COUNTY' AND year = '2022'
    AND commodity_desc = 'CATTLE' AND short_desc = 'CATTLE, INCL CALVES - INVENTORY'
    AND domain_desc = 'TOTAL' AND value IS NOT NULL
)"""

_JOINED = _CLEAN + """,
joined AS (
  SELECT c.geoid, c.statefp, c.geometry, i.state_name, i.state_ansi, i.county_ansi, i.value
  FROM county_boundaries c JOIN clean i ON c.geoid = i.geoid
  WHERE c.statefp IS NULL OR c.statefp NOT IN ('02', '15', '60', '66', '69', '72', '78')
)"""

JSON_ENVELOPE_SCAN = "WITH" + _RECORDS + """
SELECT response_id, record_no, source_desc, agg_level_desc, year, commodity_desc, short_desc,
       domain_desc, state_name, state_ansi, county_ansi, value_text, load_time
FROM recs
"""

SURVEY_SLICE = "WITH" + _RECORDS + """
SELECT response_id, record_no, state_name, state_ansi, county_ansi, value_text FROM recs
WHERE source_desc = 'CENSUS' AND agg_level_desc = 'COUNTY' AND year = '2022'
  AND commodity_desc = 'CATTLE' AND short_desc = 'CATTLE, INCL CALVES - INVENTORY'
  AND domain_desc = 'TOTAL'
"""

PARSE_GROUPED_NUMBER = "WITH" + _RECORDS + """
SELECT response_id, record_no, value_text, value FROM recs
"""

DROP_NON_NUMERIC = PARSE_GROUPED_NUMBER + " WHERE value IS NOT NULL"

BUILD_GEOID = "WITH" + _RECORDS + """
SELECT response_id, record_no, state_ansi, county_ansi, geoid FROM recs
"""

INVENTORY_CLEAN = "WITH" + _CLEAN + """
SELECT * FROM clean
"""

PROJECT_COLUMNS = "SELECT geoid, statefp, geometry FROM county_boundaries"

EXCLUDE_CODES = """
SELECT * FROM county_boundaries
WHERE statefp IS NULL OR statefp NOT IN ('02', '15', '60', '66', '69', '72', '78')
"""

BOUNDARY_ATTRIBUTE_JOIN = "WITH" + _CLEAN + """
SELECT c.geoid, c.statefp, c.geometry, i.state_name, i.state_ansi, i.county_ansi, i.value
FROM county_boundaries c JOIN clean i ON c.geoid = i.geoid
"""

COUNTY_INVENTORY = "WITH" + _JOINED + """
SELECT * FROM joined
"""

TABLE_SHAPE = "WITH" + _JOINED + """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS INTEGER) AS column_count FROM joined
"""

INVENTORY_UNMATCHED_GEOIDS = "WITH" + _CLEAN + """
SELECT geoid, CAST(count(*) AS BIGINT) AS records FROM clean
WHERE geoid IS NOT NULL AND geoid NOT IN (SELECT geoid FROM county_boundaries)
GROUP BY geoid
"""

STATE_INVENTORY_TOTALS = "WITH" + _JOINED + """
SELECT statefp, CAST(sum(value) AS DOUBLE) AS total_value, CAST(count(*) AS BIGINT) AS joined_rows,
       CAST(count(DISTINCT geoid) AS BIGINT) AS counties
FROM joined GROUP BY statefp
"""

COUNTY_INVENTORY_NULL_PROFILE = "WITH" + _JOINED + """
SELECT 'geoid' AS column_name, CAST(count(*) - count(geoid) AS BIGINT) AS null_count FROM joined
UNION ALL SELECT 'statefp', CAST(count(*) - count(statefp) AS BIGINT) FROM joined
UNION ALL SELECT 'geometry', CAST(count(*) - count(geometry) AS BIGINT) FROM joined
UNION ALL SELECT 'state_name', CAST(count(*) - count(state_name) AS BIGINT) FROM joined
UNION ALL SELECT 'state_ansi', CAST(count(*) - count(state_ansi) AS BIGINT) FROM joined
UNION ALL SELECT 'county_ansi', CAST(count(*) - count(county_ansi) AS BIGINT) FROM joined
UNION ALL SELECT 'value', CAST(count(*) - count(value) AS BIGINT) FROM joined
"""

CSV_SINK = "SELECT geoid, statefp, countyfp, name FROM county_boundaries"

INVENTORY_LATEST_REVISION = """
WITH""" + _RECORDS.replace(
    "SELECT response_id,\n         (CASE", "SELECT response_id, requested_at,\n         (CASE"
).replace(
    "SELECT response_id, CAST(generate_subscripts", "SELECT response_id, requested_at, CAST(generate_subscripts"
).replace(
    "  SELECT response_id, record_no, r.source_desc", "  SELECT response_id, requested_at, record_no, r.source_desc"
) + """,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY geoid, source_desc, agg_level_desc, year, short_desc, domain_desc
    ORDER BY load_time DESC NULLS LAST, requested_at DESC NULLS LAST,
             response_id DESC NULLS LAST, record_no DESC) AS rn
  FROM recs WHERE geoid IS NOT NULL
)
SELECT geoid, source_desc, agg_level_desc, year, short_desc, domain_desc, value_text, value,
       load_time, response_id
FROM ranked WHERE rn = 1
"""

INVENTORY_WITHHELD_COUNTS = "WITH" + _RECORDS + """
SELECT lpad(state_ansi, CAST(greatest(length(state_ansi), 2) AS INTEGER), '0') AS statefp,
       CASE WHEN value_text IS NULL THEN 'missing'
            WHEN regexp_replace(value_text, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
            ELSE regexp_replace(value_text, '^\\s+|\\s+$', '', 'g') END AS marker,
       CAST(count(*) AS BIGINT) AS records
FROM recs
WHERE source_desc = 'CENSUS' AND agg_level_desc = 'COUNTY' AND year = '2022'
  AND commodity_desc = 'CATTLE' AND short_desc = 'CATTLE, INCL CALVES - INVENTORY'
  AND domain_desc = 'TOTAL' AND value IS NULL
GROUP BY 1, 2
"""
