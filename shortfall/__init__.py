"""Sales margin reconciliation on Spark.

Given a product cost list and sales lines, find the sales that fell below the
required price (taxed effective cost plus a markup) and work out how much can
be claimed back, in money and in units of stock, with summaries by customer
and product and reports of the product names that were corrected or left
unmatched.
"""

__version__ = "0.1.0"
