"""Predictive models for the portfolio, trained on the full dataset with Spark ML estimators.

To prevent target leakage, no model uses an agreement's status or any payment after its cutoff.
"""
