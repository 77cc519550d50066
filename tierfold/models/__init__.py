"""Models fitted to the stored summaries: trends, cycles, forecasts, regimes and probe faults."""
