"""DataFrame-to-DataFrame operators: loads, measures, windows, forecasts, reports."""
