"""File-based registry of named model versions, one of which is live."""

from pyspark.sql import SparkSession
from tillwatch.sources.files import Location
