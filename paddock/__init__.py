"""paddock: Spark-native jobs for live-animal trade series and livestock geography.

The package turns raw trade extracts and boundary files into analysis-ready tables:

* ``sources``    readers and writers for extract lines, GeoJSON features, saved API
                 responses, boundary archives and CSV folders;
* ``operators``  DataFrame-to-DataFrame steps: cleaning, commodity labelling, series
                 aggregation, data-quality reports, county inventory and geometry;
* ``functions``  column expressions: unit price, series id, number parsing, county ids,
                 map projections and great-circle distance;
* ``plans``      whole jobs that chain the operators over a folder of tables;
* ``streaming``  Structured Streaming versions of the ingest and series jobs.

Every operator is lazy: it takes DataFrames and column names and returns a DataFrame.
Nothing collects a table to the driver.
"""

__version__ = "0.1.0"
