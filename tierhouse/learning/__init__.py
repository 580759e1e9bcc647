"""Machine learning on warehouse data: entity resolution, purchase prediction and demand forecasting."""
