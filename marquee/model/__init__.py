"""The factor model: training, scoring, recommendation, baselines and evaluation."""
