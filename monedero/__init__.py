"""Monedero: a Spark warehouse and analytics library for a lending and payments wallet.

Raw app tables (signups, profile changes, merchants, wallet events, loans and
servicing reports) are cleaned into a dimensional warehouse (calendar, type-2
customers, merchants, transaction fact, loan snapshot fact, quarantines) and
analysed for credit risk, profitability, customer behaviour and trends.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and distributes the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
