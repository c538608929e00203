"""Classification, forecasting, clustering and outlier detection on warehouse data."""
