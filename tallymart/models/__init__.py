"""Models trained on sales data.

Each model aggregates the sales in Spark, fits on the aggregates and scores in a single pass. Training iterations
never rescan the sales.
"""
