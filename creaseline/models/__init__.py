"""Models for ratings, forecasts, playing styles and player identity resolution."""
