"""pitwall: a PySpark batch and streaming toolkit for motor-racing data.

It loads raw CSV and JSON deliveries under declared schemas, cleans them into
silver and gold catalog tables, assigns gap-free keys at any scale, and runs
race analytics, data-quality reports, feed upserts and streaming jobs, all as
DataFrame and Spark SQL plans.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
