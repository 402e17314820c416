"""basketlake: grocery order and basket analytics on Apache Spark.

Lands raw CSV deliveries as text tables, conforms them into typed orders, order
lines and a product catalog, checks every table against declarative quality rules
before publishing it, and builds marts and basket analyses with DataFrame operations.
"""

__version__ = "0.1.0"
