"""Clean, load and analyse a book catalogue, its readers and their ratings on Spark."""

__version__ = "0.1.0"
