"""tessera: Spark-native analytics for payment, shop, web-event and crypto-exchange data.

Every job is a DataFrame-in / DataFrame-out function that runs on Spark SQL,
Structured Streaming and MLlib. ``tessera.plans`` holds runnable jobs that read
the platform's Parquet tables from a folder and return a result DataFrame.
"""

__version__ = "0.1.0"
