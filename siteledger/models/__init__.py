"""Models trained on site history. Training and inference both run on Spark."""
