"""The command line runs a job and writes its output."""

import tempfile

from paddock.__main__ import main
from tests.helpers import data_dir


def test_cli_writes_state_centroids(spark):
    out = tempfile.mkdtemp(prefix="paddock-cli-") + "/centroids"
    main(["state-weighted-centroids", "--tables", data_dir("sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert rows and {"statefp", "total_weight", "centroid_lon", "centroid_lat", "distance_km"} <= set(rows[0].asDict())
