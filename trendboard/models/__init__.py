"""Statistical models built on the reports: curve fitting, forecasting and curve shape comparison."""
