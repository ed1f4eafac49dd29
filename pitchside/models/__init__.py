"""Machine learning and search models for playing styles, forecasts, team selection and signing recommendations."""
