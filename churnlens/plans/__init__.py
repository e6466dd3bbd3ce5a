"""Business plans: cohorts, labels, feature blocks, snapshots, evaluation and jobs."""
