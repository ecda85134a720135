"""Models fitted to the catalogue: missing-value imputation, segmentation and topic modelling."""
