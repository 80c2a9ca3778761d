"""Spark-native analytics for a retailer's back office: sales reports, customer
balances, faceted order search, catalog listings, data-quality audits, guarded
bulk changes and shopping-cart state, all as DataFrame jobs."""

__version__ = "0.1.0"
