"""Statistical models, each fitted across all sites or meters in a single run."""
