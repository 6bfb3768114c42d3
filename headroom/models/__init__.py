"""Models fitted on campaign results: response curves, forecasts, scores and budget plans."""
