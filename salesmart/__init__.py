"""Retail sales mart on Spark.

Turns a landed feed of order lines into a validated star schema (dates,
customers, products and ship modes around a sales fact) and reports KPIs
over both the star and the raw lines, using built-in Spark operators only.
"""

__version__ = "0.1.0"
