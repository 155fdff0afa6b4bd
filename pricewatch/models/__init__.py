"""Machine learning jobs. Feature engineering, training and scoring all run on Spark."""
