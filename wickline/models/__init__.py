"""Classifiers that predict whether a strategy signals on the next bar."""
