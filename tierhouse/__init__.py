"""A bronze, silver and gold sales warehouse on PySpark."""
