"""Pharmacy-claims repricing and savings analytics on Spark.

Claims are repriced at a cost-plus pharmacy's unit prices and compared with what was
paid and with the benchmark acquisition cost.  The result is kept as a monthly savings
summary, partitioned by payer dataset, on which the reporting functions operate.
"""

__version__ = "0.1.0"
