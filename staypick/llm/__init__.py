"""Jobs that prepare training text: filtering, near-duplicate removal, decontamination, mixing and search."""
