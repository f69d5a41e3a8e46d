"""Queries on the reader-book graph, each computed from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwash.graph import structure
from shelfwash.sources.dataset import Dataset
from shelfwash.workspace import materialize
