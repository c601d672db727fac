"""Machine learning models: hot-spot types, fire power imputation, monthly forecasts, regional risk and fire regimes."""
