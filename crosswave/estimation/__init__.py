"""Weighted estimates, replicate-weight standard errors, grouped model fits and calibration."""
