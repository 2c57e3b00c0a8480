"""lampkit: fleet analytics for connected street-lamp controllers on Apache Spark.

Controllers drive up to four lamps each and report a nested telemetry message every few
seconds. lampkit ingests those messages, tracks device status and fault alerts, reports
traffic, energy, cost and savings, builds per-reading features and trains and applies a
failure classifier and an isolation-forest anomaly detector. Every operator is a
``DataFrame -> DataFrame`` function that works on the whole fleet at once; the jobs in
:mod:`lampkit.plans.jobs` wire them to stored tables.
"""

__version__ = "0.1.0"
