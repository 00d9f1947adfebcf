"""Models trained on the warehouse tables: forecasts, clusters, factors and anomaly scores."""
