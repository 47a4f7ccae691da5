"""Filing analytics: distributions, taxpayer history, audit screening, sketches and ML models."""
