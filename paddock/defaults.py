"""Default parameters of the trade and inventory jobs.

These values define the published analysis; every operator takes them as arguments, so a
caller can run the same jobs over another range, province or statistic.
"""

from __future__ import annotations

import datetime as _dt

# Analysis range of the trade series, both ends inclusive (60 months).
ANALYSIS_START = _dt.date(2019, 10, 1)
ANALYSIS_END = _dt.date(2024, 9, 30)

# Trade columns that must be present for a row to be usable.
REQUIRED_TRADE_FIELDS = ("period", "state", "value", "animal_type", "flow_type")

# Keys of one monthly trading series row, and the parts of a series id, in order.
SERIES_KEYS = ("period", "state", "animal_type", "flow_type", "label")
SERIES_ID_PARTS = ("state", "animal_type", "flow_type", "label")
SERIES_ID_SEPARATOR = "_"

# Header names of the five trade columns in raw extract files, and our column names.
EXTRACT_COLUMNS = {
    "Period": "period",
    "Commodity": "commodity",
    "State": "state",
    "Value ($)": "value",
    "Quantity": "quantity",
}

# Province whose agricultural regions the region job reduces to centroids.
REGION_PROVINCE = "48"

# State FIPS codes outside the contiguous United States: Alaska, Hawaii, American Samoa,
# Guam, Northern Mariana Islands, Puerto Rico and the Virgin Islands.
NON_CONTIGUOUS_STATE_CODES = ("02", "15", "60", "66", "69", "72", "78")

# The county inventory statistic: 2022 census cattle head count at county level.
INVENTORY_SLICE = {
    "source_desc": "CENSUS",
    "agg_level_desc": "COUNTY",
    "year": "2022",
    "commodity_desc": "CATTLE",
    "short_desc": "CATTLE, INCL CALVES - INVENTORY",
    "domain_desc": "TOTAL",
}

# Border crossing used as the destination of the distance calculation (degrees).
BORDER_CROSSING_LAT = 49.001291
BORDER_CROSSING_LON = -111.960102

# Mean Earth radius in kilometres (IUGG), used by the haversine distance.
EARTH_RADIUS_KM = 6371.0088

# Upper bounds for joining a side by broadcast; larger sides take a shuffle join.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
