"""Air traffic models. Each is trained on Spark, saved, and reloaded for inference."""
