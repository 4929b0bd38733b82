"""Graph operators over the training citations. The ground-truth network is never used here."""
