"""pitlane: a Spark-native data lake for motor-racing timing data.

Lap and pit-stop feeds are landed as raw files, converted to typed Parquet, summarised per tyre
stint for every driver and race in one distributed plan, and published as search-index documents.
Every stage is a DataFrame-to-DataFrame function; reading and writing happen at the edges.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
