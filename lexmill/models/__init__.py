"""Models trained on term counts: classification, document clustering, topics and term vectors."""
