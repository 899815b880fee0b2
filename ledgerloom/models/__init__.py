"""Machine learning models: failure risk, gas price forecasting and account segmentation."""
