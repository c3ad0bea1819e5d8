"""gridlens: electricity-sector analytics on Spark.

Loads and cleans station, meter and statistics tables; reports capacity mix,
renewable seasonality, supply deficits and fuel stress; and runs forecasts,
inventory policies, least-cost dispatch, segmentation, storage sizing and
investment appraisal for many stations, regions and scenarios at once.

Every analysis is a DataFrame -> DataFrame function in ``gridlens.plans``;
each also has a job form taking ``(spark, data_dir)`` that reads the tables
from ``data_dir`` and returns the result DataFrame.
"""

__version__ = "0.1.0"
