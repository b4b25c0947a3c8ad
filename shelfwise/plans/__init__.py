"""Model, build, check and report plans composed from the operators."""
