"""Queries that land a data directory's downloads into a new raw zone in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.landing.inventory import build_inventory, read_landed_lines
from skytally.months import FIRST_MONTHLY_LOAD, FileMonth
from skytally.plans.lineage import new_work_folder
from skytally.sources.raw_zone import RawZone
from skytally.sources.tables import read_table
