"""Models trained on shop history: risk scores, delivery estimates, segments, forecasts and recommendations."""
