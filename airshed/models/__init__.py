"""Models trained on readings: forecasts, exceedance risk, flag scores and site comparisons."""
