"""Models trained on the exports. All data processing runs in Spark; only a few coefficients are collected."""
