"""Models trained on bar data. Fitting and scoring are separate so that models can be persisted."""
