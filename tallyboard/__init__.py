"""Daily performance scorecards for customer-service agents, built with Spark from messy exports."""

__version__ = "0.1.0"
