"""The marketplace's models, analyses, metrics, marts, checks and jobs, as DataFrame plans."""
