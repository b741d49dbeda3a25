"""Entry points for training and applying the models on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from stayledger.sources.dataset import Dataset

# Bookings made on or after this date are held out of training.
TEST_START_DATE = date(2024, 11, 1)
