"""Machine learning on the staging models. Trained models are stored as warehouse tables."""
