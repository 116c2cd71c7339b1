"""stilecount: cleaning and relating location-keyed counter time series on Spark.

Raw weekly turnstile readings become repaired daily flows per device, station,
zone and borough; published test-count versions become daily positivity
tables; and both are related to income per zone. Every step is a
DataFrame-to-DataFrame function, so one lazy Spark plan runs from the raw
tables to any result.
"""

__version__ = "0.1.0"
