"""Models trained on completed cases to make predictions for running cases."""
