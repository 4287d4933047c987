"""Fitted models and transformers: scalers, power transforms, model matrices, linear models and networks."""
