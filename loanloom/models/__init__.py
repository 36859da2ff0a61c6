"""Machine learning jobs. All row processing runs in Spark; fitted models are small parameter sets saved as JSON."""
