"""Statistical models of complaints and lots. All fitting and scoring runs on the executors."""
