"""Statistical models, forecasts and recommendations."""
