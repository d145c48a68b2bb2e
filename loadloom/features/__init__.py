"""Features and targets for load forecasting, from hourly series to the model-ready table."""
