"""Models trained on contact data. Training and scoring both run as Spark jobs."""
