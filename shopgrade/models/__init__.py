"""Models trained on the portfolio. Feature engineering, training and inference all run on the cluster."""
