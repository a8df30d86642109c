"""tallyhouse: a Spark-native sales and review warehouse.

Extracts products, customers, orders and order lines from CSV extracts, an
operational database and a JSON API, consolidates them by business key (the
last writer wins by source order), validates keys and constraints, and
publishes a star schema -- calendar, product, customer and channel
dimensions, a sales fact and a review fact -- all or nothing.  Reports over
the star are plain DataFrames.
"""

__version__ = "0.1.0"
