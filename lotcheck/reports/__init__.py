"""DataFrame transformations that build reports from the biochar sheets and validation findings."""
