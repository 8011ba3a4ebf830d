"""Machine learning models trained on the catalogue and evaluated on held-out data against simple baselines."""
