"""An incremental food-delivery warehouse on Spark: staging, a dimensional model and payout reports."""

__version__ = "0.2.0"
