"""Models fitted to ridership data: station clustering, forecasting and day category inference."""
