"""Feature engineering on pitch data: appearances, baselines, window features and the fatigue label."""
