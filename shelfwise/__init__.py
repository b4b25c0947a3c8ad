"""shelfwise: a Spark-native supply-chain warehouse.

Raw product, supplier, warehouse, store, inventory, shipment and sales records
are landed, deduplicated to their latest version, typed, and kept as a star
schema of four dimensions and three facts. Quality checks and business reports
run on top of those tables. Every transform is a DataFrame function; Spark
plans, shuffles and executes the work.
"""

__version__ = "0.1.0"
