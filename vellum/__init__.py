"""Review analytics on PySpark: composable DataFrame transforms, batch and
streaming jobs for product-review data delivered as Parquet."""

__version__ = "0.1.0"
