"""ledgerloom: a Spark library for the finance close of a fleet operator.

Enrich and classify general-ledger actuals, restate and actualize forecast
scenarios, consolidate everything into reporting tables, and report on
purchase orders, headcount, fleet miles and activity, all as DataFrame jobs.
"""

__version__ = "0.1.0"
