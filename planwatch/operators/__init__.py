"""DataFrame operators over a run log: attempts, activity, baselines, steps, history, audits, sketches."""
