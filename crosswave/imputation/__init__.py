"""Stochastic imputation of missing responses within each cycle and region."""
