"""salesdock: a PySpark sales warehouse.

Raw order-desk extracts are cleaned and validated into operational tables,
loaded into a star schema with repeatable surrogate keys, and queried by sales,
data-quality and customer-analytics reports. `salesdock.jobs` holds one function
per job, each taking a Spark session and the folder of raw extracts;
`python -m salesdock` runs the loads against a persistent store.
"""
